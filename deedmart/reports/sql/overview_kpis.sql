with years as (select year(date_key) as annee, count(*) as n, median(prix_m2) as price from @fact_sales group by all)
select c.annee, y.n as sale_count, y.price as median_prix_m2, (coalesce(y.price, 0) - p.price) / p.price as yoy_change
from (select distinct annee from @date_dimension) as c
left join years as y on y.annee = c.annee
left join years as p on p.annee = c.annee - 1
