with transfers as (
    select count(*) as line_count, sum(valeur_fonciere) as naive, max(valeur_fonciere) as price
    from @stage_lines
    group by id_mutation
)
select
    line_count, count(*) as transfer_count, sum(naive) as naive_total, sum(price) as once_total,
    naive_total / nullif(once_total, 0) as overstatement_factor
from transfers
group by line_count
