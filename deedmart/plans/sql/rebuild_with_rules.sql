-- NaN is tested as text: Parquet statistics leave it out, and DuckDB would fold isnan() to false from them.
with limits as (
    select
        rule_set_id,
        if(surface_bati_min::text <> 'nan', surface_bati_min, 9) as area,
        if(prix_m2_min::text <> 'nan', prix_m2_min, 300) as low,
        if(prix_m2_max::text <> 'nan', prix_m2_max, 20000) as high
    from rule_sets
),
sales as (
    select *, valeur_fonciere / nullif(surface_reelle_bati, 0) as prix_m2
    from @stage_lines join limits on surface_reelle_bati > area
    where type_local in ('Maison', 'Appartement')
    qualify count(*) over (partition by rule_set_id, id_mutation) = 1
        and nature_mutation = 'Vente' and valeur_fonciere > 0 and prix_m2 between low and high
),
defaults as materialized (select id_mutation, true as in_default from @fact_sales)
select
    rule_set_id,
    count(id_mutation) as sale_count,
    count(id_mutation) - count(in_default) as gained,
    (select count(*) from defaults) - count(in_default) as lost,
    sum(valeur_fonciere) as total_price,
    median(prix_m2) as median_prix_m2
from rule_sets left join sales using (rule_set_id) left join defaults using (id_mutation)
group by rule_set_id
