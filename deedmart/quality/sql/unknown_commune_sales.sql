select id_mutation, commune_key, date_key, valeur_fonciere
from @fact_sales anti join commune_register on code_commune = commune_key
where commune_key is not null
