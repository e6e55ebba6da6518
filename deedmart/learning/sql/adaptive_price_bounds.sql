with recursive prices as materialized (
    select c.code_departement, type_local as type_bien_key, prix_m2
    from @sale_candidates as s join @commune_dimension as c using (code_commune)
    where valeur_fonciere > 0 and c.code_departement is not null
),
remaining as (
    select *, 0 as step from prices
    union all
    select code_departement, type_bien_key, prix_m2, step + 1
    from (
        select
            *,
            min(prix_m2) over market < max(prix_m2) over market
                and abs(ln(prix_m2) - avg(ln(prix_m2)) over market) > 3 * stddev_pop(ln(prix_m2)) over market
                as outlier
        from remaining
        window market as (partition by code_departement, type_bien_key)
    )
    qualify not outlier and bool_or(outlier) over (partition by code_departement, type_bien_key)
),
steps as (
    select code_departement, type_bien_key, step, count(*) as n, min(prix_m2) as low, max(prix_m2) as high
    from remaining
    group by all
)
select
    code_departement, type_bien_key, max(n) as candidates, min(n) as kept, max(step) as rounds,
    max(low) as lowest_prix_m2, min(high) as highest_prix_m2
from steps
group by all
