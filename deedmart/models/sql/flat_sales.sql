-- Every sale with its year, its month and its commune's labels, which are null where unknown.
select
    f.*, year(date_key) as annee, (year(date_key) * 100 + month(date_key))::integer as annee_mois,
    c.nom_commune, c.code_departement
from @fact_sales as f
left join @commune_dimension as c using (commune_key)
