with sales as materialized (select * from @flat_sales where code_departement is not null and annee is not null),
cells as (select commune_key, type_bien_key, annee, count(*) as n from sales group by all),
matched as (
    select c.commune_key, c.type_bien_key, c.annee, p.n / c.n as weight
    from cells as c
    join cells as p on p.commune_key = c.commune_key and p.type_bien_key = c.type_bien_key and p.annee = c.annee - 1
),
shares as (
    select
        code_departement, annee, prix_m2,
        sum(weight) over (partition by code_departement, annee order by prix_m2)
            / sum(weight) over (partition by code_departement, annee) as reached
    from sales join matched using (commune_key, type_bien_key, annee)
),
constant_mix as (
    select
        code_departement, annee, count(*) as n,
        (min(prix_m2) filter (reached >= 0.499999999) + min(prix_m2) filter (reached >= 0.500000001)) / 2 as price
    from shares
    group by all
),
matched_prior as (
    select code_departement, m.annee, median(prix_m2) as price
    from sales as s
    join matched as m on m.commune_key = s.commune_key and m.type_bien_key = s.type_bien_key and m.annee = s.annee + 1
    group by all
),
years as (select code_departement, annee, count(*) as n, median(prix_m2) as price from sales group by all)
select
    code_departement, annee, y.n as sale_count, coalesce(c.n, 0) as matched_sales, y.price as median_prix_m2,
    p.price as prior_prix_m2, c.price as constant_mix_prix_m2, c.price / m.price as price_factor,
    y.price / p.price / price_factor as mix_factor
from years as y
join (select code_departement, annee + 1 as annee, price from years) as p using (code_departement, annee)
left join constant_mix as c using (code_departement, annee)
left join matched_prior as m using (code_departement, annee)
