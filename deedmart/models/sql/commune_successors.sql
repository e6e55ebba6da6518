with recursive history as materialized (select * from @commune_history),
pointers as (select code_commune as code, absorbed_by from history where absorbed_by is not null),
walk as (
    select code_commune, code_commune as code, [code_commune] as visited from commune_register
    union all
    select code_commune, absorbed_by, list_append(visited, absorbed_by)
    from walk join pointers using (code)
    where not list_contains(visited, absorbed_by)
),
ends as (select * from walk anti join pointers using (code))
select r.code_commune, code as current_code, h.nom_commune as current_name, (len(visited) - 1)::integer as hops
from commune_register as r
left join ends using (code_commune)
left join history as h on h.code_commune = code and h.is_current
