select
    commune_key, year(date_key) as annee, type_bien_key, count(*) as sale_count,
    sum(valeur_fonciere) as total_price, median(valeur_fonciere) as median_price, median(prix_m2) as median_prix_m2,
    median(surface_bati) as median_area, if(count(*) >= 30, median(prix_m2), null) as reliable_prix_m2
from @fact_sales
group by all
