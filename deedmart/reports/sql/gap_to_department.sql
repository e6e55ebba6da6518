with sales as materialized (select * from @flat_sales where annee is not null and commune_key is not null),
communes as (
    select
        commune_key, annee, type_bien_key, code_departement, count(*) as sale_count, median(prix_m2) as median_prix_m2
    from sales
    group by all
),
baselines as (
    select code_departement, annee, type_bien_key, median(prix_m2) as department_prix_m2 from sales group by all
)
select *, (median_prix_m2 - department_prix_m2) / department_prix_m2 as gap
from communes left join baselines using (code_departement, annee, type_bien_key)
