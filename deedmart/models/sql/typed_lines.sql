-- Every raw line with its typed columns. The raw row stays available as `raw`.
with numbers as (
    select
        l as raw,
        l.*,
        [
            if(
                regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                and isfinite(try_cast(text as double)),
                try_cast(text as double),
                null
            )
            for text in [
                replace(valeur_fonciere, ',', '.'), surface_reelle_bati, nombre_pieces_principales,
                surface_terrain, nombre_lots, longitude, latitude
            ]
        ] as number,
        regexp_extract(
            date_mutation,
            '^ *([0-9]{4})([-/])([0-9]{1,2})([-/])([0-9]{1,2})(?:[ T](?:[01][0-9]|2[0-3])(?::[0-5][0-9]){2})? *$',
            ['y', 'first_mark', 'm', 'second_mark', 'd']
        ) as part
    from mutation_lines as l
)
select
    * exclude (number, part) replace (
        if(
            part.first_mark = part.second_mark and part.y > '0000',
            try_cast(concat_ws('-', part.y, part.m, part.d) as date),
            null
        ) as date_mutation,
        number[1] as valeur_fonciere,
        number[2] as surface_reelle_bati,
        number[4] as surface_terrain,
        try_cast(round(number[5]) as integer) as nombre_lots,
        number[6] as longitude,
        number[7] as latitude
    ),
    try_cast(round(number[3]) as integer) as nombre_pieces
from numbers
