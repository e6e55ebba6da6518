with measured as (
    select
        filter_id, count(*) as sale_count, sum(valeur_fonciere) as total_price,
        median(valeur_fonciere) as median_price, median(prix_m2) as median_prix_m2,
        median(surface_bati) as median_area, if(count(*) >= 30, median(prix_m2), null) as reliable_prix_m2
    from @selection_matches
    where in_period and in_place and of_type and of_size
    group by filter_id
)
select filter_id, measured.* exclude (filter_id) from report_filters left join measured using (filter_id)
