with pairs as (
    select code_departement, millesime from departments, (select distinct millesime from mutation_lines)
    union
    select code_departement, millesime from mutation_lines
)
select
    p.code_departement, p.millesime, d.code_departement is not null as known, count(l.millesime) as line_count,
    count(distinct id_mutation) as transfer_count, count(distinct code_commune) as commune_count,
    line_count / greatest(transfer_count, 1) as lines_per_transfer
from pairs as p
left join departments as d on d.code_departement = p.code_departement
left join mutation_lines as l
    on l.code_departement is not distinct from p.code_departement and l.millesime = p.millesime
group by 1, 2, 3
