select distinct
    type_bien_key,
    type_bien_key as libelle,
    coalesce(list_position(['Maison', 'Appartement'], type_bien_key), 99) as ordre_affichage
from @fact_sales
