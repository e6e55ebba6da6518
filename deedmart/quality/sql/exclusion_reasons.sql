with transfers as (
    select id_mutation, count(*) as line_count, count(*) filter (type_local in ('Maison', 'Appartement')) as typed
    from @stage_lines
    group by all
),
dwellings as (
    select
        id_mutation, count(*) as n, first(nature_mutation) as nature, first(valeur_fonciere) as price,
        first(surface_reelle_bati) as area
    from @dwelling_lines
    group by all
)
select
    id_mutation,
    line_count,
    coalesce(n, 0) as dwelling_lines,
    case
        when typed = 0 then 'no_dwelling'
        when n is null then 'area'
        when n > 1 then 'several_dwellings'
        when nature is distinct from 'Vente' then 'nature'
        when price is null or price <= 0 then 'price'
        when price / area < 300 then 'too_cheap'
        when price / area > 20000 then 'too_dear'
        else 'retained'
    end as outcome
from transfers left join dwellings using (id_mutation)
