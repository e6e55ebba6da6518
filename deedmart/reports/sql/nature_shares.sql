with transfers as (
    select year(min(date_mutation)) as annee, min(nature_mutation) as nature_mutation, max(valeur_fonciere) as price
    from @stage_lines
    group by id_mutation
),
natures as (
    select annee, nature_mutation, count(*) as transfer_count, coalesce(sum(price) filter (price > 0), 0) as total_price
    from transfers
    group by all
)
select
    *,
    transfer_count / sum(transfer_count) over (partition by annee) as count_share,
    total_price / nullif(sum(total_price) over (partition by annee), 0) as value_share
from natures
