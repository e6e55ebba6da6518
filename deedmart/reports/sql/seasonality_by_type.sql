select
    (row_number() over (order by mois, ordre_affichage))::integer as position,
    nom_mois, libelle, count(*) as sale_count, median(prix_m2) as median_prix_m2
from @fact_sales join @date_dimension using (date_key) join @type_dimension using (type_bien_key)
group by mois, nom_mois, ordre_affichage, libelle
