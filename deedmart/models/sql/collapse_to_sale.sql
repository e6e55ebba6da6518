select
    id_mutation,
    count(*) as nb_locaux_batis,
    min(date_mutation) as date_mutation,
    min(nature_mutation) as nature_mutation,
    max(valeur_fonciere) as valeur_fonciere,
    min(type_local) as type_local,
    sum(surface_reelle_bati) as surface_bati,
    max(nombre_pieces) as nombre_pieces,
    coalesce(sum(surface_terrain), 0) as surface_terrain,
    min(code_commune) as code_commune,
    min(nom_commune) as nom_commune,
    min(code_departement) as code_departement,
    avg(longitude) as longitude,
    avg(latitude) as latitude
from @dwelling_lines
group by all
