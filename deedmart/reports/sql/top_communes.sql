with names as (
    select nom_commune, median(prix_m2) as median_prix_m2, count(*) as sale_count
    from @flat_sales
    where commune_key is not null
    group by all
)
select (row_number() over (order by median_prix_m2 desc, nom_commune nulls last))::integer as position, *
from names
where sale_count >= 50
qualify position <= 10
