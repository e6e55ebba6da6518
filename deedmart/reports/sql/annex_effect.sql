with annexed as (select id_mutation from @retained_sale_lines where not is_dwelling and type_local <> ''),
sales as (select *, id_mutation in (from annexed) as bundled from @fact_sales where date_key is not null)
select
    year(date_key) as annee, type_bien_key,
    count(*) filter (not bundled) as alone_sales, count(*) filter (bundled) as bundled_sales,
    median(prix_m2) filter (not bundled) as alone_prix_m2, median(prix_m2) filter (bundled) as bundled_prix_m2,
    bundled_prix_m2 / alone_prix_m2 as bundled_ratio
from sales
group by 1, 2
