-- Every record of every delivery, with the 17 fields that staging needs, and whether it is well formed.
with records as (
    select
        *,
        [
            nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
            for field in regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)
        ] as fields,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') and len(fields) = len(names)
            as is_accepted
    from extract_rows join @classified_deliveries using (file_id)
)
select
    row_id, file_id, status, is_accepted, file_name,
    fields[list_position(names, 'id_mutation')] as id_mutation,
    fields[list_position(names, 'date_mutation')] as date_mutation,
    fields[list_position(names, 'nature_mutation')] as nature_mutation,
    fields[list_position(names, 'valeur_fonciere')] as valeur_fonciere,
    fields[list_position(names, 'code_commune')] as code_commune,
    fields[list_position(names, 'nom_commune')] as nom_commune,
    fields[list_position(names, 'code_departement')] as code_departement,
    fields[list_position(names, 'code_postal')] as code_postal,
    fields[list_position(names, 'ancien_code_commune')] as ancien_code_commune,
    fields[list_position(names, 'ancien_nom_commune')] as ancien_nom_commune,
    fields[list_position(names, 'type_local')] as type_local,
    fields[list_position(names, 'surface_reelle_bati')] as surface_reelle_bati,
    fields[list_position(names, 'nombre_pieces_principales')] as nombre_pieces_principales,
    fields[list_position(names, 'surface_terrain')] as surface_terrain,
    fields[list_position(names, 'nombre_lots')] as nombre_lots,
    fields[list_position(names, 'longitude')] as longitude,
    fields[list_position(names, 'latitude')] as latitude
from records
