with loaded as (select * from @classified_deliveries where status = 'loaded'),
required as (
    select unnest([
        'id_mutation', 'date_mutation', 'nature_mutation', 'valeur_fonciere', 'code_commune', 'nom_commune',
        'code_departement', 'code_postal', 'ancien_code_commune', 'ancien_nom_commune', 'type_local',
        'surface_reelle_bati', 'nombre_pieces_principales', 'surface_terrain', 'nombre_lots', 'longitude',
        'latitude'
    ]) as column_name
),
counted as (
    select
        column_name,
        (select count(*) from loaded where list_contains(names, column_name)) as files_with,
        (select count(*) from loaded where not list_contains(names, column_name)) as files_without
    from (from required union select unnest(names) from loaded)
)
select column_name, column_name in (from required) as needed, files_with > 0 as present, files_with, files_without
from counted
