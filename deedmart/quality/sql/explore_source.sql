select 'column' as section, column_name as label, null::double as amount from (describe mutation_lines)
union all
select 'volume', 'lines', count(*) from mutation_lines
union all
select 'volume', 'transfers', count(distinct id_mutation) from mutation_lines
union all
select 'volume', 'lines_per_transfer', count(*) / greatest(count(distinct id_mutation), 1) from mutation_lines
union all
select 'first_date', min(date_mutation), null from mutation_lines
union all
select 'last_date', max(date_mutation), null from mutation_lines
union all
select 'type', coalesce(type_local, '(non bâti)'), count(*) from mutation_lines group by 2
union all
(select 'nature', nature_mutation, count(*) from mutation_lines group by 2 order by 3 desc, 2 nulls last limit 8)
