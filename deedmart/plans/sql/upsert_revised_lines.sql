with latest as (
    select *
    from mutation_revisions
    where id_mutation is not null
    qualify published_at = max(published_at) over (partition by id_mutation)
)
select * exclude (loaded_at), null::timestamptz as revised_at
from main.mutation_lines anti join latest using (id_mutation)
union all by name
select * exclude (published_at, withdrawn), published_at as revised_at
from latest
qualify not bool_or(withdrawn) over (partition by id_mutation)
