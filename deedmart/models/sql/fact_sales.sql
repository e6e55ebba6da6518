select
    md5(id_mutation) as mutation_key, id_mutation, date_mutation, date_mutation as date_key,
    code_commune as commune_key, type_local as type_bien_key, valeur_fonciere,
    surface_reelle_bati as surface_bati, coalesce(surface_terrain, 0) as surface_terrain, nombre_pieces,
    prix_m2, longitude, latitude
from @sale_candidates
where prix_m2 between 300 and 20000
