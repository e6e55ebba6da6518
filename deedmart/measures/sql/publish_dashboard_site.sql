with sales as materialized (select * from @flat_sales),
communes as materialized (select * from @commune_dimension),
years as materialized (select distinct annee from @date_dimension),
territories (code_departement, code_commune) as (
    select null, null
    union select code_departement, null from communes
    union select null, code_commune from communes
),
periods as (select annee from years union select null),
types as (select libelle from @type_dimension union select null),
placed as (
    select null as department, null as commune, * from sales
    union all select code_departement, null, * from sales where code_departement is not null
    union all select null, commune_key, * from sales where commune_key is not null
),
measured as materialized (
    select
        department, commune, period, label,
        nullif(count(*) filter (own), 0) as sale_count, sum(valeur_fonciere) filter (own) as total_price,
        median(valeur_fonciere) filter (own) as median_price, median(prix_m2) filter (own) as median_prix_m2,
        median(surface_bati) filter (own) as median_area,
        median(prix_m2) filter (
            of_type and annee + 1 in (select annee from years) and (period is null or period = annee + 1)
        ) as prior,
        median(prix_m2) filter (of_type and annee = 2021) as base,
        nullif(count(*) filter (in_period and type_bien_key = 'Maison'), 0) as houses
    from (
        select
            s.*, p.annee as period, t.libelle as label, p.annee is null or p.annee = s.annee as in_period,
            t.libelle is null or t.libelle = type_bien_key as of_type, in_period and of_type as own
        from placed as s, periods as p, types as t
    )
    group by department, commune, period, label
)
select
    c.*, m.sale_count, m.total_price, m.median_price, m.median_prix_m2, m.median_area,
    if(m.sale_count >= 30, m.median_prix_m2, null) as reliable_prix_m2, m.prior as prior_prix_m2,
    (coalesce(m.median_prix_m2, 0) - m.prior) / m.prior as yoy_change, 100 * m.median_prix_m2 / m.base as index_100,
    m.houses / m.sale_count as house_share,
    (coalesce(m.median_prix_m2, 0) - e.median_prix_m2) / e.median_prix_m2 as territory_gap
from (select * from territories, periods, types) as c
left join measured as m
    on m.department is not distinct from c.code_departement and m.commune is not distinct from c.code_commune
    and m.period is not distinct from c.annee and m.label is not distinct from c.libelle
left join (select * from measured where department is null and commune is null) as e
    on e.period is not distinct from c.annee and e.label is not distinct from c.libelle
