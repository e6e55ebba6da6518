select
    commune_key, nom_commune, count(*) as sale_count,
    nullif(count(*) filter (type_bien_key = 'Maison'), 0) / count(*) as house_share
from @flat_sales
where commune_key is not null
group by all
