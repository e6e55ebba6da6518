select
    type_bien_key, (floor(surface_bati / 10) * 10)::bigint as area_from, count(*) as sale_count,
    count(*) / sum(count(*)) over (partition by type_bien_key) as share
from @fact_sales
group by 1, 2
