with measured as (
    select
        filter_id,
        median(prix_m2) filter (in_period and in_place and of_type) as own,
        median(prix_m2) filter (
            later_in_period and in_place and of_type and later in (select date_key from @date_dimension)
        ) as prior,
        median(prix_m2) filter (annee = 2021 and in_place and of_type) as base,
        median(prix_m2) filter (in_period and of_type) as territory,
        count(*) filter (in_period and in_place and type_bien_key = 'Maison') as houses,
        count(*) filter (in_period and in_place and of_type) as sales
    from @selection_matches
    where of_size
    group by filter_id
)
select
    filter_id,
    prior as prior_prix_m2,
    (coalesce(own, 0) - prior) / prior as yoy_change,
    100 * own / base as index_100,
    nullif(houses, 0) / nullif(sales, 0) as house_share,
    (coalesce(own, 0) - territory) / territory as territory_gap
from report_filters left join measured using (filter_id)
