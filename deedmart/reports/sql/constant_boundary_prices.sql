select
    coalesce(current_code, commune_key) as current_code, year(date_key) as annee, count(*) as sale_count,
    count(distinct commune_key) as source_codes, median(prix_m2) as median_prix_m2,
    if(count(*) >= 30, median(prix_m2), null) as reliable_prix_m2
from @fact_sales left join @commune_successors on code_commune = commune_key
where commune_key is not null and date_key is not null
group by 1, 2
