select
    id_mutation, date_key, annee, trimestre, mois, nom_mois, est_week_end, commune_key, nom_commune,
    code_departement, issue_de_fusion, libelle, ordre_affichage, valeur_fonciere, surface_bati, nombre_pieces,
    prix_m2
from @fact_sales
join @date_dimension using (date_key)
join @commune_dimension using (commune_key)
join @type_dimension using (type_bien_key)
