select
    code_departement, annee, type_bien_key, count(*) as sale_count,
    quantile_cont(valeur_fonciere, 0.1) as p10, quantile_cont(valeur_fonciere, 0.25) as p25,
    median(valeur_fonciere) as p50, quantile_cont(valeur_fonciere, 0.75) as p75,
    quantile_cont(valeur_fonciere, 0.9) as p90, avg(valeur_fonciere) as mean_price,
    mean_price / p50 as mean_to_median
from @flat_sales
where annee is not null and code_departement is not null
group by code_departement, annee, type_bien_key
