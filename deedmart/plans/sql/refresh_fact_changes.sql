with earlier as (select id_mutation, f as sale from @fact_sales as f),
later as (
    with mutation_lines as (select * from @upsert_revised_lines)
    select id_mutation, f as sale from @fact_sales as f
)
select
    id_mutation,
    case when e.sale is null then 'insert' when l.sale is null then 'delete' else 'update' end as change,
    e.sale.date_key as old_date, l.sale.date_key as new_date,
    e.sale.valeur_fonciere as old_price, l.sale.valeur_fonciere as new_price,
    e.sale.prix_m2 as old_prix_m2, l.sale.prix_m2 as new_prix_m2
from earlier as e full join later as l using (id_mutation)
where e.sale is distinct from l.sale
