-- Every selection beside every sale, with a flag for each kind of filter that the sale passes.
select
    filter_id,
    s.*,
    (f.annee is null or f.annee = s.annee) and (f.trimestre is null or f.trimestre = quarter(date_key))
        and (f.mois is null or f.mois = month(date_key)) as in_period,
    (date_key + interval 1 year)::date as later,
    (f.annee is null or f.annee = year(later)) and (f.trimestre is null or f.trimestre = quarter(later))
        and (f.mois is null or f.mois = month(later)) as later_in_period,
    (f.code_commune is null or f.code_commune = commune_key)
        and (f.code_departement is null or f.code_departement = s.code_departement) as in_place,
    f.libelle is null or f.libelle = type_bien_key as of_type,
    f.nombre_pieces is null or f.nombre_pieces = s.nombre_pieces as of_size
from report_filters as f, @flat_sales as s
