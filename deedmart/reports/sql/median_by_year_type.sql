select year(date_key) as annee, type_bien_key, median(prix_m2) as median_prix_m2, count(*) as sale_count
from @fact_sales
where date_key is not null
group by all
