select *
from @typed_lines
where id_mutation is not null and type_local in ('Maison', 'Appartement') and surface_reelle_bati > 9
