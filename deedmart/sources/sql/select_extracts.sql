with requested as (
    select departement, millesime::integer as millesime
    from unnest(['31', '34']) as d (departement), range(2020, 2026) as y (millesime)
)
select
    departement, millesime, file_name is not null as available, count(row_id) as line_count,
    count(distinct id_mutation) as transfer_count
from requested
left join (select * from @classified_deliveries where status = 'loaded') using (departement, millesime)
left join @loaded_records using (file_name)
group by all
