"""Extract format and parsing: one CSV file per department and year, with possible schema drift between files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import expr, row_number

from deedmart.functions.csv_text import split_record, unquote

NAME_PATTERN = r"mutations_([0-9A-Z]+)_([0-9]{4})\.csv\.gz"
_ANCHORED_NAME_PATTERN = rf"^{NAME_PATTERN}\z"

# The publisher's columns, in their usual order. Any other column of an extract goes to `extra_fields`.
RAW_COLUMNS = (
    "id_mutation",
    "date_mutation",
    "numero_disposition",
    "nature_mutation",
    "valeur_fonciere",
    "adresse_numero",
    "adresse_nom_voie",
    "code_postal",
    "code_commune",
    "nom_commune",
    "code_departement",
    "ancien_code_commune",
    "ancien_nom_commune",
    "id_parcelle",
    "nombre_lots",
    "type_local",
    "surface_reelle_bati",
    "nombre_pieces_principales",
    "nature_culture",
    "surface_terrain",
    "longitude",
    "latitude",
)
_LINEAGE_COLUMNS = ("file_id", "file_name", "departement", "millesime")


def format_extract_name(department: str, year: int) -> str:
    return f"mutations_{department}_{year:04d}.csv.gz"


def classify_deliveries(log: DataFrame) -> DataFrame:
    """Add `departement`, `millesime` and `status` to a log of (file_id, file_name, received_at, header_line).

    The status is 'ignored' if the file name does not fully match `NAME_PATTERN`, 'empty' if there is no header,
    'already_present' if the same extract was delivered earlier, and 'loaded' otherwise.
    """
    arrival_window = Window.partitionBy("file_name", "has_header").orderBy(
        "received_at", "file_id"
    )
    return (
        log.selectExpr(
            "*",
            f"nullif(regexp_extract(file_name, r'{_ANCHORED_NAME_PATTERN}', 1), '') AS departement",
            f"try_cast(regexp_extract(file_name, r'{_ANCHORED_NAME_PATTERN}', 2) AS int) AS millesime",
            "coalesce(header_line, '') <> '' AS has_header",
        )
        .withColumn("arrival", row_number().over(arrival_window))
        .selectExpr(
            "* EXCEPT (has_header, arrival)",
            """CASE WHEN departement IS NULL THEN 'ignored'
                    WHEN NOT has_header THEN 'empty'
                    WHEN arrival > 1 THEN 'already_present'
                    ELSE 'loaded' END AS status""",
        )
    )


def parse_header_names() -> Column:
    """Parse a delivery's `header_line` into an array of column names, without normalizing them."""
    return expr(f"transform({split_record('header_line')}, name -> {unquote('name')})")


def parse_records(
    records: DataFrame, deliveries: DataFrame, carry: Sequence[str] = ()
) -> DataFrame:
    """Parse each (file_id, line_text) record using its delivery's header. Also supports streaming DataFrames.

    All fields remain strings, and empty or missing fields become null. Records with malformed quoting or a
    field count that differs from the header get null fields, with the original line in `rejected_text`.
    """
    raw_columns_expr = "array({})".format(
        ", ".join(f"'{name}'" for name in RAW_COLUMNS)
    )
    header_layouts = deliveries.withColumn("names", parse_header_names()).selectExpr(
        *_LINEAGE_COLUMNS,
        "array_size(names) AS width",
        f"transform({raw_columns_expr}, name -> int(array_position(names, name)) - 1) AS places",
        f"array_except(names, {raw_columns_expr}) AS extra_names",
        "transform(extra_names, name -> int(array_position(names, name)) - 1) AS extra_places",
    )

    def build_field_expr(index_expr: str) -> str:
        return f"nullif({unquote(f'get(fields, {index_expr})')}, '')"

    return (
        records.withColumn("fields", expr(split_record("line_text")))
        .join(header_layouts, "file_id")
        .withColumn("fields", expr("if(array_size(fields) = width, fields, NULL)"))
        .selectExpr(
            *carry,
            *_LINEAGE_COLUMNS,
            *[
                f"{build_field_expr(f'places[{index}]')} AS {name}"
                for index, name in enumerate(RAW_COLUMNS)
            ],
            f"map_from_arrays(extra_names, transform(extra_places, place -> {build_field_expr('place')})) AS extra_fields",
            "if(fields IS NULL, line_text, NULL) AS rejected_text",
        )
    )


def filter_valid_records(parsed: DataFrame) -> DataFrame:
    """Drop rejected records and return the rest as raw lines."""
    return parsed.filter("rejected_text IS NULL").drop("rejected_text")
