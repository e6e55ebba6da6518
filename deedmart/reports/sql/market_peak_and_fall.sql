with points as materialized (select * from @rolling_year_median where reliable_prix_m2 is not null),
peaks as (
    select distinct on (code_departement, type_bien_key)
        code_departement, type_bien_key, annee_mois as peak_month, reliable_prix_m2 as peak_prix_m2
    from points
    order by reliable_prix_m2 desc, annee_mois
),
troughs as (
    select distinct on (code_departement, type_bien_key)
        code_departement, type_bien_key, annee_mois as trough_month, reliable_prix_m2 as trough_prix_m2
    from points join peaks using (code_departement, type_bien_key)
    where annee_mois > peak_month
    order by reliable_prix_m2, annee_mois
)
select *, 1 - trough_prix_m2 / peak_prix_m2 as fall
from peaks left join troughs using (code_departement, type_bien_key)
