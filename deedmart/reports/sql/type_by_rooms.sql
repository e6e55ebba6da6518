select
    nombre_pieces,
    count(*) filter (type_bien_key = 'Maison') as house_sales,
    median(prix_m2) filter (type_bien_key = 'Maison') as house_prix_m2,
    count(*) filter (type_bien_key = 'Appartement') as flat_sales,
    median(prix_m2) filter (type_bien_key = 'Appartement') as flat_prix_m2
from @fact_sales
group by all
