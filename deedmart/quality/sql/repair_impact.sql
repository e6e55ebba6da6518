with earlier as (select id_mutation, f as sale from @fact_sales as f),
later as (
    with mutation_lines as (
        select * replace (
            regexp_replace(date_mutation, '^ *(\d\d?)/(\d\d?)/(\d{4}) *$', '\3-\2-\1') as date_mutation,
            regexp_replace(
                regexp_replace(regexp_replace(valeur_fonciere, '(\d) (\d{3})\b', '\1\2'), '(\d) (\d{3})\b', '\1\2'),
                ' ?€ *$',
                ''
            ) as valeur_fonciere,
            regexp_replace(code_commune, '^(\d{4})$', '0\1') as code_commune,
            regexp_replace(replace(surface_reelle_bati, ',', '.'), 'm[²2] *$', '') as surface_reelle_bati,
            regexp_replace(replace(surface_terrain, ',', '.'), 'm[²2] *$', '') as surface_terrain,
            regexp_replace(nombre_pieces_principales, '^[TF](\d+)$', '\1') as nombre_pieces_principales,
            replace(longitude, ',', '.') as longitude,
            replace(latitude, ',', '.') as latitude,
            case lower(trim(type_local, ' '))
                when 'maison' then 'Maison' when 'appartement' then 'Appartement' else type_local
            end as type_local,
            if(lower(trim(nature_mutation, ' ')) = 'vente', 'Vente', nature_mutation) as nature_mutation
        )
        from main.mutation_lines
    )
    select id_mutation, f as sale from @fact_sales as f
)
select
    id_mutation,
    case when e.sale is null then 'insert' when l.sale is null then 'delete' else 'update' end as change,
    if(
        change = 'update',
        concat_ws(
            ',',
            if(e.sale.date_key is distinct from l.sale.date_key, 'date_mutation,date_key', null),
            if(e.sale.commune_key is distinct from l.sale.commune_key, 'commune_key', null),
            if(e.sale.surface_terrain is distinct from l.sale.surface_terrain, 'surface_terrain', null),
            if(e.sale.nombre_pieces is distinct from l.sale.nombre_pieces, 'nombre_pieces', null),
            if(e.sale.longitude is distinct from l.sale.longitude, 'longitude', null),
            if(e.sale.latitude is distinct from l.sale.latitude, 'latitude', null)
        ),
        null
    ) as changed_columns,
    e.sale.prix_m2 as old_prix_m2,
    l.sale.prix_m2 as new_prix_m2
from earlier as e full join later as l using (id_mutation)
where e.sale is distinct from l.sale
