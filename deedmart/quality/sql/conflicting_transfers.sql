select
    id_mutation, count(*) as line_count, count(distinct valeur_fonciere) as price_count,
    count(distinct date_mutation) as date_count, count(distinct nature_mutation) as nature_count,
    count(distinct code_commune) as commune_count, min(valeur_fonciere) as lowest_price,
    max(valeur_fonciere) as highest_price
from @stage_lines
group by id_mutation
having greatest(price_count, date_count, nature_count, commune_count) > 1
