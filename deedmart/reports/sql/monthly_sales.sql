select annee_mois, nom_mois, count(id_mutation) as sale_count
from @date_dimension left join @fact_sales using (date_key)
group by all
