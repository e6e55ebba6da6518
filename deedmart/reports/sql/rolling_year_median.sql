with sales as materialized (select * from @flat_sales where annee is not null and code_departement is not null),
months as (select * from @calendar_months order by annee_mois offset 11),
grid as (select * from (select distinct code_departement, type_bien_key from sales), months)
select
    g.code_departement, g.type_bien_key, g.annee_mois, count(prix_m2) as sale_count,
    if(count(prix_m2) >= 30, median(prix_m2), null) as reliable_prix_m2
from grid as g
left join sales as s
    on s.code_departement = g.code_departement and s.type_bien_key = g.type_bien_key
    and s.annee_mois <= g.annee_mois and s.annee_mois > g.annee_mois - 100
group by all
