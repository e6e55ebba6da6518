with results as materialized (select * from @check_suite),
models (model, row_count) as (
    select 'stg_mutations', count(*) from @stage_lines
    union all
    select 'fct_mutation', count(*) from @fact_sales
    union all
    select 'dim_commune', count(*) from @commune_dimension
    union all
    select 'dim_date', count(*) from @date_dimension
    union all
    select 'dim_type_bien', count(*) from @type_dimension
)
select
    model, row_count, count(rule) as checks, count(*) filter (not passed) as failed_checks,
    model not in ('dim_date', 'dim_type_bien') or fact_passed as published
from models
left join results using (model),
    (select bool_and(passed) as fact_passed from results where model = 'fct_mutation')
group by all
