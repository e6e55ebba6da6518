with events as (
    select * from commune_events join commune_register using (code_commune) where date_effet > date_creation
),
ends as (
    select code_commune, date_effet as ended, code_absorbant
    from events
    where type_evenement = 'fusion' and code_absorbant <> code_commune
    qualify row_number() over (partition by code_commune order by date_effet, event_id) = 1
),
names as (
    select code_commune, date_creation as valid_from, nom_commune from commune_register
    union all
    select code_commune, date_effet, nouveau_nom
    from events left join ends using (code_commune)
    where type_evenement = 'renommage' and nouveau_nom is not null and (ended is null or date_effet < ended)
    qualify row_number() over (partition by code_commune, date_effet order by event_id desc) = 1
),
changes as (
    select * from names
    qualify nom_commune is distinct from lag(nom_commune) over (partition by code_commune order by valid_from)
),
periods as (
    select *, lead(valid_from) over (partition by code_commune order by valid_from) as next_from from changes
)
select
    code_commune, valid_from, coalesce(next_from, ended) as valid_to, p.nom_commune, code_departement,
    valid_to is null as is_current, if(next_from is null, code_absorbant, null) as absorbed_by
from periods as p
join commune_register using (code_commune)
left join ends using (code_commune)
