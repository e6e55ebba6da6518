"""Entry points for the warehouse jobs. Each runs on `data_dir` and writes its tables under `output`."""

from pyspark.sql import DataFrame, SparkSession

from deedmart.datasets import (
    LINES,
    REVISIONS,
    build_derived_star,
    output_path,
    read_raw_lines,
    read_table,
    read_recorded_deliveries,
    staged_lines,
    table_path,
)
from deedmart.models.rules import DEFAULT_RULES, Rules
from deedmart.models.star import DIM_DATE, FACT_TABLE
from deedmart.plans import catalog, quarantine, refresh, revisions, scenarios
from deedmart.plans.export import export_star
from deedmart.plans.warehouse import Warehouse
from deedmart.quality import audits
from deedmart.quality.suite import run_checks
from deedmart.storage.table import Table


def _open_table(spark: SparkSession, output: str | None, name: str) -> Table:
    return Table(spark, output_path(spark, output, name))


def _open_or_build_warehouse(
    spark: SparkSession, data_dir: str, output: str | None
) -> Warehouse:
    """Open the warehouse that `build_star` wrote under `output` as is, or build one for this run if unset."""
    warehouse = Warehouse(spark, output_path(spark, output, "warehouse"))
    if not output:
        warehouse.load(table_path(data_dir, LINES))
    return warehouse


def _build_revised_store(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> revisions.LineStore:
    store = revisions.LineStore(spark, output_path(spark, output, name))
    store.start(read_raw_lines(spark, data_dir))
    store.merge(read_table(spark, data_dir, REVISIONS))
    return store


def build_star(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build and validate the warehouse, and return a summary of its five models."""
    warehouse = Warehouse(spark, output_path(spark, output, "warehouse"))
    return warehouse.build(table_path(data_dir, LINES), rules).summary()


def check_suite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the 24 data quality checks on the stored star schema and return the failure count of each."""
    return run_checks(
        _open_or_build_warehouse(spark, data_dir, output).star()
    ).to_frame(spark)


def control_figures(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Measure how much a naive sum of prices would overstate the market value in the stored star schema."""
    return audits.control_figures(
        _open_or_build_warehouse(spark, data_dir, output).star()
    )


def export_star_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the four marts as Parquet, and report each export's row count and size."""
    return export_star(
        _open_or_build_warehouse(spark, data_dir, output),
        output_path(spark, output, "parquet"),
    )


def export_star_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the four marts as CSV, and report each export's header, row count and size."""
    return export_star(
        _open_or_build_warehouse(spark, data_dir, output),
        output_path(spark, output, "csv"),
        "csv",
    )


def validate_each_extract(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and validate a separate star schema per extract. The stored report also lists the failed checks."""
    report = refresh.validate_each_extract(read_recorded_deliveries(spark, data_dir))
    return (
        _open_table(spark, output, "extract_validation")
        .replace(report)
        .drop("failed_check_names")
    )


def quarantine_incomplete_sales(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish complete sales, quarantine the rest, and list their missing values."""
    published_table, quarantine_table = (
        _open_table(spark, output, f"{FACT_TABLE}_{suffix}")
        for suffix in ("complete", "quarantine")
    )
    return quarantine.quarantine_incomplete_sales(
        read_raw_lines(spark, data_dir), published_table, quarantine_table
    )


def rebuild_with_rules(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild the fact table for each saved rule set, and report sales gained and lost against the default rules."""
    rule_sets = read_table(spark, data_dir, "rule_sets")
    fact_table, index_table = (
        _open_table(spark, output, name)
        for name in (f"{FACT_TABLE}_by_rule_set", "rule_set_facts")
    )
    return scenarios.rebuild_with_rules(
        staged_lines(spark, data_dir), rule_sets, fact_table, index_table
    )


def upsert_revised_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert later releases into the stored raw lines and return the merged result."""
    return _build_revised_store(spark, data_dir, output, "revised_lines").lines()


def republish_warehouse(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the warehouse to the catalog and as an export, then republish it with later releases applied."""
    warehouse = Warehouse(spark, output_path(spark, output, "published"))
    export_dir = output_path(spark, output, "published_exports")
    initial_stats = catalog.publish_warehouse(
        warehouse, table_path(data_dir, LINES), export_dir
    )
    revised_store = _build_revised_store(spark, data_dir, output, "published_lines")
    revised_stats = catalog.publish_warehouse(
        warehouse, revised_store.location(), export_dir
    )
    return initial_stats.selectExpr("1 AS edition", "*").union(
        revised_stats.selectExpr("2 AS edition", "*")
    )


def refresh_fact_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply later releases to the stored fact table, and list its inserts, updates and deletes."""
    fact_table, change_log = (
        _open_table(spark, output, f"{FACT_TABLE}_{suffix}")
        for suffix in ("revised", "changes")
    )
    if not fact_table.exists():
        fact_table.replace(build_derived_star(spark, data_dir).fact)
    revisions.refresh_fact(
        fact_table, change_log, read_table(spark, data_dir, REVISIONS)
    )
    return revisions.get_fact_changes(fact_table, change_log)


def roll_five_year_window(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the latest extract year, retire the oldest and rebase the price index."""
    fact_table, date_table = (
        _open_table(spark, output, f"rolling_{name}") for name in (FACT_TABLE, DIM_DATE)
    )
    return revisions.roll_window(
        _build_revised_store(spark, data_dir, output, "rolling_lines"),
        fact_table,
        date_table,
    )
