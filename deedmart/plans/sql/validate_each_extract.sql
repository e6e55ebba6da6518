-- A freshly built star can only fail four checks: a sale's date or commune, a commune's name, and the totals.
with mutation_lines as (select * from @loaded_records),
lines as materialized (select * from @typed_lines where id_mutation is not null),
sales as (
    select *
    from @dwelling_lines
    qualify count(*) over (partition by file_name, id_mutation) = 1
        and nature_mutation = 'Vente' and valeur_fonciere / surface_reelle_bati between 300 and 20000
),
facts as (
    select
        file_name,
        count(*) as sale_count,
        make_date(max(year(date_mutation)) + 1, 1, 1) - make_date(min(year(date_mutation)), 1, 1) as days,
        count(distinct type_local) as type_count,
        bool_or(date_mutation is null)::integer + bool_or(code_commune is null)::integer
            + (sum(repeated) <= sum(valeur_fonciere::decimal(28, 9)))::integer as failed
    from sales
    join (select file_name, id_mutation, sum(valeur_fonciere::decimal(28, 9)) as repeated from lines group by all)
        using (file_name, id_mutation)
    group by all
),
staged as (
    select
        file_name, count(*) as n, count(distinct code_commune) as communes,
        (count(distinct code_commune) filter (nom_commune is not null) < communes)::integer as failed
    from lines
    group by file_name
)
select
    file_name, coalesce(n, 0) as staged_lines, coalesce(sale_count, 0) as sale_count,
    coalesce(communes, 0) as commune_count, coalesce(days, 0) as calendar_days, coalesce(type_count, 0) as type_count,
    (coalesce(facts.failed, 0) + coalesce(staged.failed, 0))::bigint as failed_checks, failed_checks = 0 as passed
from @classified_deliveries left join staged using (file_name) left join facts using (file_name)
where status = 'loaded'
