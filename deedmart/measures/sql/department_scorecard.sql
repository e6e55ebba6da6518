with sales as materialized (select * from @flat_sales),
sold as materialized (
    select
        code_departement, annee, count(*) as sale_count, sum(valeur_fonciere) as total_price,
        median(valeur_fonciere) as median_price, median(prix_m2) as median_prix_m2,
        median(surface_bati) as median_area, if(count(*) >= 30, median(prix_m2), null) as reliable_prix_m2,
        count(*) filter (type_bien_key = 'Maison') as houses
    from sales
    group by code_departement, annee
),
departments as (select code_departement from @commune_dimension union select code_departement from sold),
years as (select annee from @date_dimension union select annee from sold),
territory as (select annee, median(prix_m2) as price from sales group by annee)
select
    d.code_departement, y.annee, c.* exclude (code_departement, annee, houses),
    p.median_prix_m2 as prior_prix_m2,
    coalesce(c.median_prix_m2, 0) / p.median_prix_m2 - 1 as yoy_change,
    100 * c.median_prix_m2 / b.median_prix_m2 as index_100,
    nullif(c.houses, 0) / c.sale_count as house_share,
    coalesce(c.median_prix_m2, 0) / t.price - 1 as territory_gap
from departments as d
cross join years as y
left join sold as c on c.code_departement is not distinct from d.code_departement and c.annee is not distinct from y.annee
left join sold as p on p.code_departement is not distinct from d.code_departement and p.annee = y.annee - 1
left join sold as b on b.code_departement is not distinct from d.code_departement and b.annee = 2021
left join territory as t on t.annee is not distinct from y.annee
