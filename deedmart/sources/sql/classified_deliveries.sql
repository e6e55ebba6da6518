with named as (
    select *, regexp_extract(file_name, '^mutations_([0-9A-Z]+)_([0-9]{4})\.csv\.gz$', ['d', 'y']) as part
    from extract_files
)
select
    * exclude (part),
    nullif(part.d, '') as departement,
    try_cast(part.y as integer) as millesime,
    case
        when part.d = '' then 'ignored'
        when coalesce(header_line, '') = '' then 'empty'
        when count(nullif(header_line, '')) over (partition by file_name order by received_at, file_id) > 1
            then 'already_present'
        else 'loaded'
    end as status,
    [
        if(name ^@ '"', replace(name[2:-2], '""', '"'), name)
        for name in regexp_extract_all(header_line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
    ] as names
from named
