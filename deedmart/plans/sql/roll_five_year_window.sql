with revised as materialized (select *, millesime > max(millesime) over () - 5 as kept from @upsert_revised_lines),
figures as (
    with mutation_lines as (select * from revised where kept)
    select millesime, count(*) as n, median(prix_m2) as median_prix_m2
    from @sale_candidates
    where prix_m2 between 300 and 20000
    group by all
)
select
    millesime, kept, line_count, coalesce(n, 0) as sale_count, median_prix_m2,
    100 * median_prix_m2 / (select arg_min(median_prix_m2, millesime) from figures) as index_100
from (select millesime, kept, count(*) as line_count from revised group by all)
left join figures using (millesime)
