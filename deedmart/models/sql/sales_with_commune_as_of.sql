select
    id_mutation,
    date_key,
    commune_key,
    case
        when date_key is null or commune_key is null then 'incomplete'
        when commune_key not in (select code_commune from commune_register) then 'unknown'
        when valid_from is null then 'out_of_period'
        else 'matched'
    end as status,
    nom_commune,
    valid_from
from @fact_sales
left join @commune_history
    on code_commune = commune_key and valid_from <= date_key and date_key < coalesce(valid_to, 'infinity')
