with fact as materialized (select * from @fact_sales),
communes as materialized (select * from @commune_dimension),
dates as materialized (select * from @date_dimension),
types as materialized (select * from @type_dimension),
cells as (
    select
        'fct_mutation' as model,
        unnest([
            'mutation_key', 'id_mutation', 'date_key', 'commune_key', 'type_bien_key', 'valeur_fonciere',
            'surface_bati', 'prix_m2'
        ]) as name,
        unnest([
            mutation_key, id_mutation, date_key::text, commune_key, type_bien_key, valeur_fonciere::text,
            surface_bati::text, prix_m2::text
        ]) as value
    from fact
    union all
    select 'dim_commune', unnest(['commune_key', 'nom_commune']), unnest([commune_key, nom_commune]) from communes
    union all
    select 'dim_date', unnest(['date_key', 'annee']), unnest([date_key::text, annee::text]) from dates
    union all
    select 'dim_type_bien', 'type_bien_key', type_bien_key from types
),
offences (model, rule, column_name) as (
    select model, 'not_null', name from cells where value is null
    union all
    select model, 'unique', name from cells group by model, name, value having count(value) > 1
    union all
    select model, 'relationships', name
    from cells anti join (select * from cells where model <> 'fct_mutation') using (name, value)
    where value is not null
    union all
    select 'dim_type_bien', 'accepted_values', 'libelle' from types where libelle not in ('Maison', 'Appartement')
    union all
    select 'fct_mutation', 'bounds', 'prix_m2' from fact where not coalesce(prix_m2 between 300 and 20000, false)
    union all
    select 'fct_mutation', 'deduplicated', 'valeur_fonciere'
    from @retained_sale_lines
    having sum(if(is_dwelling, 0, line_price)::decimal(28, 9)) <= 0
),
checks as (
    select model, rule, unnest(names) as column_name
    from (values
        ('fct_mutation', 'not_null', [
            'mutation_key', 'id_mutation', 'date_key', 'commune_key', 'type_bien_key', 'valeur_fonciere',
            'surface_bati', 'prix_m2'
        ]),
        ('fct_mutation', 'unique', ['mutation_key', 'id_mutation']),
        ('fct_mutation', 'relationships', ['date_key', 'commune_key', 'type_bien_key']),
        ('fct_mutation', 'bounds', ['prix_m2']),
        ('fct_mutation', 'deduplicated', ['valeur_fonciere']),
        ('dim_commune', 'not_null', ['commune_key', 'nom_commune']),
        ('dim_commune', 'unique', ['commune_key']),
        ('dim_date', 'not_null', ['date_key', 'annee']),
        ('dim_date', 'unique', ['date_key']),
        ('dim_type_bien', 'not_null', ['type_bien_key']),
        ('dim_type_bien', 'unique', ['type_bien_key']),
        ('dim_type_bien', 'accepted_values', ['libelle'])
    ) as listed (model, rule, names)
)
select model, rule, column_name, count(o.rule) as failures, failures = 0 as passed
from checks left join offences as o using (model, rule, column_name)
group by 1, 2, 3
