select
    id_mutation,
    lag(id_mutation) over dwelling as previous_id,
    id_parcelle,
    type_local as type_bien_key,
    lag(date_mutation) over dwelling as previous_date,
    date_mutation as date_key,
    (date_key - previous_date)::integer as days_held,
    valeur_fonciere / lag(valeur_fonciere) over dwelling as price_ratio
from @sale_candidates
where prix_m2 between 300 and 20000 and date_mutation is not null and id_parcelle <> ''
window dwelling as (
    partition by id_parcelle, type_local, surface_reelle_bati, nombre_pieces order by date_mutation, id_mutation
)
qualify previous_id is not null
