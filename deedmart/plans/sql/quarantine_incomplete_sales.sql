with sales as (select * from @sale_candidates where prix_m2 between 300 and 20000)
select id_mutation, 'date_key' as column_name, raw.date_mutation as source_text, valeur_fonciere
from sales
where date_mutation is null
union all
select id_mutation, 'commune_key', raw.code_commune, valeur_fonciere from sales where code_commune is null
