with totals as (
    select
        commune_key,
        year(date_key) as annee,
        sum(sale_price::decimal(28, 2)) filter (is_dwelling) as once,
        sum(line_price::decimal(28, 2)) as repeated
    from @retained_sale_lines join @fact_sales using (id_mutation)
    group by all
)
select
    commune_key, annee, once::double as total_correct, repeated::double as total_gonfle,
    (repeated - once)::double as surestimation, repeated <= once as failed
from totals
