with communes as (
    select commune_key, nom_commune, count(*) as sale_count, median(prix_m2) as median_prix_m2
    from @flat_sales
    where commune_key is not null
    group by all
)
select
    side,
    (row_number() over (partition by side order by direction * median_prix_m2, commune_key))::integer as position,
    communes.*
from communes, (values ('dearest', -1), ('cheapest', 1)) as sides (side, direction)
where sale_count >= 30
qualify position <= 10
