select
    mutation_key, id_mutation, type_local, surface_reelle_bati, l.surface_terrain,
    l.valeur_fonciere as line_price, f.valeur_fonciere as sale_price,
    coalesce(type_local in ('Maison', 'Appartement') and surface_reelle_bati > 9, false) as is_dwelling
from @stage_lines as l
join @fact_sales as f using (id_mutation)
