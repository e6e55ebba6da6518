select
    id_mutation, count(*) as occurrences, count(distinct l) as distinct_lines,
    count(distinct row(type_local, surface_reelle_bati, nombre_pieces)) as distinct_dwellings
from @stage_lines as l
where type_local in ('Maison', 'Appartement') and surface_reelle_bati > 9
group by id_mutation
having count(*) > 1
