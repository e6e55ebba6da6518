select
    id_mutation, code_commune, valeur_fonciere, surface_reelle_bati as surface_bati, prix_m2,
    case when prix_m2 is null then 'missing' when prix_m2 < 300 then 'low' when prix_m2 > 20000 then 'high' end
        as problem
from @sale_candidates
where problem is not null
