with months as (select annee_mois, type_bien_key, median(prix_m2) as price from @flat_sales group by all)
select
    g.annee_mois, g.type_bien_key, m.price as median_prix_m2, p.price as prior_prix_m2,
    (coalesce(m.price, 0) - p.price) / p.price as yoy_change
from (select annee_mois, type_bien_key from @calendar_months, @type_dimension) as g
left join months as m on m.annee_mois = g.annee_mois and m.type_bien_key = g.type_bien_key
left join months as p on p.annee_mois = g.annee_mois - 100 and p.type_bien_key = g.type_bien_key
