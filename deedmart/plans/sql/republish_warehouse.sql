select 1 as edition, * from @edition_figures
union all
select 2, * from (
    with mutation_lines as materialized (select * from @upsert_revised_lines)
    select * from @edition_figures
)
