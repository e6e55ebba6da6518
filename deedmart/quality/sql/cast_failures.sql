with cells as (
    select
        millesime,
        unnest([
            {name: 'date_mutation', text: raw.date_mutation, lost: date_mutation is null},
            {name: 'valeur_fonciere', text: raw.valeur_fonciere, lost: valeur_fonciere is null},
            {name: 'surface_reelle_bati', text: raw.surface_reelle_bati, lost: surface_reelle_bati is null},
            {name: 'nombre_pieces_principales', text: raw.nombre_pieces_principales, lost: nombre_pieces is null},
            {name: 'surface_terrain', text: raw.surface_terrain, lost: surface_terrain is null},
            {name: 'nombre_lots', text: raw.nombre_lots, lost: nombre_lots is null},
            {name: 'longitude', text: raw.longitude, lost: longitude is null},
            {name: 'latitude', text: raw.latitude, lost: latitude is null}
        ], recursive := true)
    from @typed_lines
)
select
    millesime, name as column_name, count(*) as line_count, count(*) - count(text) as null_count,
    count(text) filter (lost) as unreadable_count, count(distinct text) filter (lost) as distinct_unreadable,
    min(text) filter (lost) as example
from cells
group by all
