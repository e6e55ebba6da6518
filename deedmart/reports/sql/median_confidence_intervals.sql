with cells as (
    select
        commune_key, year(date_key) as annee, type_bien_key, count(*) as n, median(prix_m2) as median_prix_m2,
        list(prix_m2 order by prix_m2) as prices
    from @fact_sales
    where commune_key is not null and date_key is not null
    group by all
),
intervals as (
    select
        *,
        [
            prices[floor(p)::integer] + (p - floor(p)) * (prices[ceil(p)::integer] - prices[floor(p)::integer])
            for p in [(n + 1 + side * 1.959963984540054 * sqrt(n)) / 2 for side in [-1, 1]]
            if n >= 6
        ] as ends
    from cells
)
select
    commune_key, annee, type_bien_key, n as sale_count, median_prix_m2, ends[1] as low_prix_m2,
    ends[2] as high_prix_m2, (ends[2] - ends[1]) / 2 / median_prix_m2 as margin
from intervals
