with recursive links as materialized (
    select distinct id_mutation, nullif(id_parcelle, '') as parcel from mutation_lines where id_mutation is not null
),
neighbours as materialized (
    select distinct a.id_mutation, b.id_mutation as other from links as a join links as b using (parcel)
),
reached as (
    select id_mutation, id_mutation as origin from links
    union
    select other, origin from reached join neighbours using (id_mutation) where origin < other
),
members as (select id_mutation, min(origin) as group_id from reached group by all),
sizes as (
    select group_id, count(distinct id_mutation) as group_transfers, count(distinct parcel) as group_parcels
    from members join links using (id_mutation)
    group by all
)
select * from members join sizes using (group_id)
