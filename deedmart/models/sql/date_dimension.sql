with span as (
    select make_date(min(year(date_key)), 1, 1) as first_day, make_date(max(year(date_key)), 12, 31) as last_day
    from @fact_sales
),
days as (select first_day + unnest(range(last_day - first_day + 1))::integer as d from span)
select
    d as date_key, d as date, year(d) as annee, quarter(d) as trimestre, month(d) as mois,
    monthname(d) as nom_mois, day(d) as jour_du_mois, dayofweek(d) as jour_semaine, isodow(d) >= 6 as est_week_end,
    (year(d) * 100 + month(d))::integer as annee_mois, concat(year(d), '-T', quarter(d)) as annee_trimestre
from days
