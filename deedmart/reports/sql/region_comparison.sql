with sales as materialized (
    select * from @flat_sales join departments using (code_departement) where annee is not null
),
cells as (
    select
        code_region, code_departement, annee, type_bien_key, count(*) as sale_count,
        if(count(*) >= 30, median(prix_m2), null) as reliable_prix_m2
    from sales
    group by all
),
regions as (select code_region, annee, type_bien_key, median(prix_m2) as region_prix_m2 from sales group by all)
select
    *,
    reliable_prix_m2 / region_prix_m2 - 1 as gap,
    if(reliable_prix_m2 is null, null, rank() over league)::integer as region_rank
from cells join regions using (code_region, annee, type_bien_key)
window league as (partition by code_region, annee, type_bien_key order by reliable_prix_m2 desc nulls last)
