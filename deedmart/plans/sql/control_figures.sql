with totals as (
    select
        count(*) filter (is_dwelling) as sale_count,
        sum(line_price) as naive_total,
        sum(sale_price) filter (is_dwelling) as correct_total
    from @retained_sale_lines
)
select
    (select count(*) from @stage_lines) as staged_lines,
    *,
    (naive_total / correct_total - 1) * 100 as overstatement_pct,
    (select count(*) from @commune_dimension where issue_de_fusion) as merged_communes
from totals
