with sales as (select * from @fact_sales join @date_dimension using (date_key)),
quarters as (select annee_trimestre, type_bien_key, median(prix_m2) as median_prix_m2 from sales group by all),
bases as (select type_bien_key, median(prix_m2) as base from sales where annee = 2021 group by all)
select annee_trimestre, type_bien_key, median_prix_m2, 100 * median_prix_m2 / base as index_100
from (select distinct annee_trimestre, type_bien_key from @date_dimension, @type_dimension)
left join quarters using (annee_trimestre, type_bien_key)
left join bases using (type_bien_key)
