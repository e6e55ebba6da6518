select
    code_commune as commune_key,
    code_commune,
    min(nom_commune) as nom_commune,
    min(code_departement) as code_departement,
    min(date_mutation) as premiere_mutation,
    max(date_mutation) as derniere_mutation,
    count(*) as nb_lignes_source,
    count(distinct nullif(ancien_code_commune, '')) as nb_anciennes_communes,
    nb_anciennes_communes > 0 as issue_de_fusion
from @stage_lines
where code_commune is not null
group by code_commune
