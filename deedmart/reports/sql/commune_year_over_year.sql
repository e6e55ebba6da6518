with priors as (select commune_key, annee + 1 as annee, median_prix_m2 as prior_prix_m2 from @commune_years)
select
    commune_key, annee, coalesce(sale_count, 0) as sale_count, median_prix_m2, prior_prix_m2,
    (coalesce(median_prix_m2, 0) - prior_prix_m2) / prior_prix_m2 as yoy_change
from @commune_years full join priors using (commune_key, annee)
where annee in (select annee from @date_dimension)
