select
    grouping(code_departement) = 1 as all_departments, grouping(annee) = 1 as all_years,
    grouping(type_bien_key) = 1 as all_types, code_departement, annee, type_bien_key, count(*) as sale_count,
    sum(valeur_fonciere) as total_price, median(valeur_fonciere) as median_price, median(prix_m2) as median_prix_m2
from @flat_sales
group by cube (code_departement, annee, type_bien_key)
having count(*) > 0
