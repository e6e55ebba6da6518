-- The only dwelling line of each market sale, before its price is judged.
select *, valeur_fonciere / surface_reelle_bati as prix_m2
from @dwelling_lines
qualify count(*) over (partition by id_mutation) = 1 and nature_mutation = 'Vente'
