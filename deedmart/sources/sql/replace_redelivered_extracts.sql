with mutation_lines as (select * from @delivered_records where is_accepted),
transfers as materialized (
    select file_id, id_mutation, count(*) as n, max(valeur_fonciere) as price from @typed_lines group by all
),
pairs as (
    select
        file_name,
        first(file_id order by received_at, file_id) as first_file_id,
        last(file_id order by received_at, file_id) as current_file_id
    from @classified_deliveries
    where status in ('loaded', 'already_present')
    group by all
),
earlier as (select file_name, id_mutation, n, price from pairs join transfers on file_id = first_file_id),
later as (select file_name, id_mutation, n, price from pairs join transfers on file_id = current_file_id)
select
    file_name,
    first_file_id,
    current_file_id,
    coalesce(sum(e.n), 0)::bigint as lines_before,
    coalesce(sum(l.n), 0)::bigint as lines_after,
    count(id_mutation) filter (e.n is null) as transfers_added,
    count(id_mutation) filter (l.n is null) as transfers_removed,
    count(id_mutation) filter (e.n > 0 and l.n > 0 and e.price is distinct from l.price) as transfers_repriced
from earlier as e
full join later as l using (file_name, id_mutation)
right join pairs using (file_name)
group by all
