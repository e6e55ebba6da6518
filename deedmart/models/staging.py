"""Staging: cast raw string columns to their types. Unparseable values become null instead of failing the load."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deedmart.errors import MissingColumnError
from deedmart.functions.parsing import (
    parse_date,
    parse_integer,
    parse_number,
    parse_price,
)

STAGING_VIEW = "stg_mutations"

# Required source columns, in order, mapped to their parser. None leaves the column as a string.
SOURCE_COLUMNS = {
    "id_mutation": None,
    "date_mutation": parse_date,
    "nature_mutation": None,
    "valeur_fonciere": parse_price,
    "code_commune": None,
    "nom_commune": None,
    "code_departement": None,
    "code_postal": None,
    "ancien_code_commune": None,
    "ancien_nom_commune": None,
    "type_local": None,
    "surface_reelle_bati": parse_number,
    "nombre_pieces_principales": parse_integer,
    "surface_terrain": parse_number,
    "nombre_lots": parse_integer,
    "longitude": parse_number,
    "latitude": parse_number,
}
TYPED_COLUMNS = {name: parser for name, parser in SOURCE_COLUMNS.items() if parser}
_COLUMN_RENAMES = {"nombre_pieces_principales": "nombre_pieces"}
_STAGING_EXPRESSIONS = [
    f"{parser.sql(name)} AS {_COLUMN_RENAMES.get(name, name)}" if parser else name
    for name, parser in SOURCE_COLUMNS.items()
]


def find_missing_columns(raw_df: DataFrame) -> list[str]:
    """Return the required source columns that are missing from `raw_df`."""
    actual_columns = set(raw_df.columns)
    return [name for name in SOURCE_COLUMNS if name not in actual_columns]


def cast_lines(raw_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cast raw lines to the 17-column staging schema, passing the `carry` columns through unchanged."""
    if missing := find_missing_columns(raw_df):
        raise MissingColumnError(f"The source lacks the column(s) {', '.join(missing)}")
    return raw_df.selectExpr(*_STAGING_EXPRESSIONS, *carry)


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows where any of `keys` is null. Unlike `dropna`, this filter is pushed down to Parquet."""
    return df.filter(" AND ".join(f"`{key}` IS NOT NULL" for key in keys))


def stage_lines(raw_df: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Cast raw lines and drop null transfer ids. Duplicates are kept because they affect what counts as a sale."""
    return drop_null_keys(cast_lines(raw_df, carry), "id_mutation")


def build_staging_query(source_relation: str) -> str:
    """Return the SQL equivalent of `stage_lines` over `source_relation`."""
    return f"SELECT {', '.join(_STAGING_EXPRESSIONS)} FROM {source_relation} WHERE id_mutation IS NOT NULL"


def publish_staging(raw_df: DataFrame) -> DataFrame:
    """Stage `raw_df` and register the result as the temporary view `stg_mutations`."""
    lines = stage_lines(raw_df)
    lines.createOrReplaceTempView(STAGING_VIEW)
    return lines
