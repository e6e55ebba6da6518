with loads as (
    select distinct strftime(loaded_at at time zone 'UTC', '%Y%m')::integer as load_month from mutation_lines
),
sales as (
    select *, valeur_fonciere / surface_reelle_bati as prix_m2
    from @dwelling_lines join loads on strftime(loaded_at at time zone 'UTC', '%Y%m')::integer <= load_month
    qualify count(*) over (partition by load_month, id_mutation) = 1
)
select
    load_month, year(date_mutation) as annee, type_local as type_bien_key, count(*) as sale_count,
    median(prix_m2) as median_prix_m2
from sales
where nature_mutation = 'Vente' and prix_m2 between 300 and 20000 and date_mutation is not null
group by all
