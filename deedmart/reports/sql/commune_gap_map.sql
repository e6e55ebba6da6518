with communes as (
    select
        commune_key, nom_commune, count(prix_m2) as sale_count,
        if(count(prix_m2) >= 30, median(prix_m2), null) as reliable_prix_m2
    from @commune_dimension left join @fact_sales using (commune_key)
    group by all
)
select *, (reliable_prix_m2 - baseline_prix_m2) / baseline_prix_m2 as gap
from communes, (select median(prix_m2) as baseline_prix_m2 from @fact_sales)
