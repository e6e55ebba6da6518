"""Delivery inventory: column coverage, available departments and years, and changes between deliveries."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    explode,
    expr,
)

from deedmart.errors import MissingInputError
from deedmart.functions.parsing import parse_price
from deedmart.models.staging import SOURCE_COLUMNS
from deedmart.session import create_local_dataframe
from deedmart.sources.deliveries import Deliveries
from deedmart.sources.extracts import (
    filter_valid_records,
    format_extract_name,
    parse_header_names,
)
from deedmart.sources.raw_table import RawTable


def source_columns(log: DataFrame) -> DataFrame:
    """Count the files with and without each column found in a loaded delivery or required by staging."""
    loaded_files = log.filter("status = 'loaded'")
    header_columns = loaded_files.select(
        explode(array_distinct(parse_header_names())).alias("column_name")
    )
    required_columns = create_local_dataframe(
        log.sparkSession,
        [(name, True) for name in SOURCE_COLUMNS],
        "column_name string, needed boolean",
    )
    return (
        header_columns.groupBy("column_name")
        .count()
        .join(required_columns, "column_name", "full")
        .fillna({"needed": False, "count": 0})
        .selectExpr(
            "column_name", "needed", "count > 0 AS present", "count AS files_with"
        )
        .withColumn(
            "files_without", loaded_files.agg(count("*")).scalar() - col("files_with")
        )
    )


@dataclass(frozen=True)
class ExtractSelection:
    """The raw `lines` of the selected extracts, and a `summary` with one row per requested department and year."""

    lines: DataFrame
    summary: DataFrame


def select_extracts(
    source: RawTable | Deliveries, departments: Iterable[str], years: Iterable[int]
) -> ExtractSelection:
    """Read only the requested departments and years. Skip missing extracts, but raise if none is available."""
    requested = {
        format_extract_name(*department_year): department_year
        for department_year in product(departments, years)
    }
    available = source.extract_names() & requested.keys()
    if not available:
        raise MissingInputError("None of the requested extracts is available")
    lines = source.lines(available)
    counts_by_file = lines.groupBy("file_name").agg(
        count("*").alias("line_count"),
        count_distinct("id_mutation").alias("transfer_count"),
    )
    requested_df = create_local_dataframe(
        source.spark,
        [
            (name, *department_year, name in available)
            for name, department_year in requested.items()
        ],
        "file_name string, departement string, millesime int, available boolean",
    )
    return ExtractSelection(
        lines,
        requested_df.join(counts_by_file, "file_name", "left")
        .fillna(0)
        .drop("file_name"),
    )


def redelivery_changes(deliveries: Deliveries) -> DataFrame:
    """Compare each extract's first and latest deliveries: line counts and added, removed or repriced transfers."""
    first = deliveries.first()
    latest = deliveries.latest()
    file_id_pairs = create_local_dataframe(
        deliveries.spark,
        [(name, first[name].file_id, latest[name].file_id) for name in first],
        "file_name string, first_file_id bigint, current_file_id bigint",
    )
    redelivered = [
        delivery for name, delivery in latest.items() if delivery != first[name]
    ]
    lines = filter_valid_records(
        deliveries.parse(first.values()).unionByName(deliveries.parse(redelivered))
    )
    # An extract delivered only once has no changes, so there is no need to group it by transfer ID.
    transfers = (
        lines.join(file_id_pairs, "file_name")
        .withColumn("price", parse_price("valeur_fonciere"))
        .groupBy(
            "file_name",
            expr("if(first_file_id = current_file_id, NULL, id_mutation) AS id"),
        )
        .agg(
            expr("count_if(file_id = first_file_id) AS before"),
            expr("count_if(file_id = current_file_id) AS after"),
            expr("max(price) FILTER (WHERE file_id = first_file_id) AS price_before"),
            expr("max(price) FILTER (WHERE file_id = current_file_id) AS price_after"),
        )
    )
    is_repriced = (
        "before > 0 AND after > 0 AND price_before IS DISTINCT FROM price_after"
    )
    changes = transfers.groupBy("file_name").agg(
        expr("sum(before) AS lines_before"),
        expr("sum(after) AS lines_after"),
        expr("count(id) FILTER (WHERE before = 0) AS transfers_added"),
        expr("count(id) FILTER (WHERE after = 0) AS transfers_removed"),
        expr(f"count(id) FILTER (WHERE {is_repriced}) AS transfers_repriced"),
    )
    return file_id_pairs.join(changes, "file_name", "left").fillna(0)
