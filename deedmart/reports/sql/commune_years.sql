select commune_key, year(date_key) as annee, count(*) as sale_count, median(prix_m2) as median_prix_m2
from @fact_sales
where commune_key is not null and date_key is not null
group by all
