with days as (select date_key, median(prix_m2) as price from @fact_sales group by all)
select
    c.date_key, prior_date, d.price as median_prix_m2, p.price as prior_prix_m2,
    (coalesce(d.price, 0) - p.price) / p.price as yoy_change
from (select date_key, (date_key - interval 1 year)::date as prior_date from @date_dimension) as c
left join days as d on d.date_key = c.date_key
left join days as p on p.date_key = prior_date
