with labels as (
    select id_mutation, 'type_local' as column_name, type_local as label, ['Maison', 'Appartement'] as allowed
    from @stage_lines
    union all
    select id_mutation, 'nature_mutation', nature_mutation, ['Vente'] from @stage_lines
)
select
    column_name, label, count(*) as line_count, count(distinct id_mutation) as transfer_count,
    regexp_full_match(label, '[ A-Za-z]*')
        and list_contains([lower(value) for value in allowed], lower(trim(label, ' '))) as near_miss
from labels
where not list_contains(allowed, label)
group by column_name, label, allowed
