"""Jobs that process the deliveries in a data directory's `extract_files` and `extract_rows` tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from deedmart.datasets import output_path, read_table, read_recorded_deliveries
from deedmart.sources import inventory
from deedmart.sources.extracts import classify_deliveries
from deedmart.sources.raw_table import RawTable


def source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns present in the extracts and any required columns that are missing."""
    return inventory.source_columns(
        classify_deliveries(read_table(spark, data_dir, "extract_files"))
    )


def select_extracts(
    spark: SparkSession,
    data_dir: str,
    departments: Iterable[str] = ("31", "34"),
    years: Iterable[int] = range(2020, 2026),
) -> DataFrame:
    """Count lines and transfers for the requested departments and years, without reading other extracts."""
    return inventory.select_extracts(
        read_recorded_deliveries(spark, data_dir), departments, years
    ).summary


def replace_redelivered_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite redelivered extracts in the raw table with their latest delivery and report the differences."""
    deliveries = read_recorded_deliveries(spark, data_dir)
    if deliveries.first():
        raw_table = RawTable(spark, output_path(spark, output, "raw"))
        raw_table.ingest(deliveries)
        raw_table.replace_redelivered(deliveries)
    return inventory.redelivery_changes(deliveries)
