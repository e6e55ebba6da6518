with transfers as (
    select id_mutation, year(min(date_mutation)) as annee, max(valeur_fonciere) as price from @stage_lines group by 1
),
steps as (
    select
        annee,
        list_position(
            ['no_dwelling', 'area', 'several_dwellings', 'nature', 'price', 'too_cheap', 'too_dear', 'retained'],
            outcome
        ) as step,
        outcome,
        count(*) as transfer_count,
        coalesce(sum(price) filter (price > 0), 0) as total_price
    from @exclusion_reasons join transfers using (id_mutation)
    group by all
)
select
    *,
    (sum(transfer_count) over (partition by annee order by step desc))::bigint as reached,
    transfer_count / reached as share_of_reached
from steps
