with sales as materialized (select * from @flat_sales where annee is not null and code_departement is not null),
grid as (select * from (select distinct code_departement from sales), @calendar_months)
select
    g.code_departement,
    g.annee_mois,
    count(*) filter (s.annee = g.annee) as ytd_sales,
    sum(valeur_fonciere) filter (s.annee = g.annee) as ytd_total_price,
    median(prix_m2) filter (s.annee = g.annee) as ytd_prix_m2,
    count(*) filter (s.annee = g.annee - 1) as prior_ytd_sales,
    median(prix_m2) filter (s.annee = g.annee - 1) as prior_ytd_prix_m2
from grid as g
left join sales as s on s.code_departement = g.code_departement and month(s.date_key) <= g.mois
group by g.code_departement, g.annee_mois
