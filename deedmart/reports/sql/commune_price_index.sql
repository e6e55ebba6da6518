select *, 100 * median_prix_m2 / base_prix_m2 as index_100
from @commune_years
left join (select commune_key, median_prix_m2 as base_prix_m2 from @commune_years where annee = 2021)
    using (commune_key)
