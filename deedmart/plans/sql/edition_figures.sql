-- What readers find of the edition that is built from mutation_lines.
select
    'staging.stg_mutations' as relation, count(*) as row_count, sum(valeur_fonciere) as total_price,
    null::bigint as exported_rows
from @stage_lines
union all
select 'marts.fct_mutation', count(*), sum(valeur_fonciere), count(*) from @fact_sales
union all
select 'marts.dim_commune', count(*), null, count(*) from @commune_dimension
union all
select 'marts.dim_date', count(*), null, count(*) from @date_dimension
union all
select 'marts.dim_type_bien', count(*), null, count(*) from @type_dimension
