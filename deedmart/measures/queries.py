"""Queries that evaluate the measures against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deedmart.datasets import build_derived_star, output_path, read_table
from deedmart.measures import comparisons, selections, site
from deedmart.storage.table import Table


def filtered_base_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the six base measures for every saved dashboard selection."""
    saved_filters = read_table(spark, data_dir, "report_filters")
    return selections.filtered_base_measures(
        build_derived_star(spark, data_dir), saved_filters
    )


def filtered_comparison_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the five comparison measures for every saved dashboard selection."""
    saved_filters = read_table(spark, data_dir, "report_filters")
    return selections.filtered_comparison_measures(
        build_derived_star(spark, data_dir), saved_filters
    )


def department_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all eleven measures for every department and year."""
    return comparisons.all_measures(
        build_derived_star(spark, data_dir), ["code_departement", "annee"]
    )


def publish_dashboard_site(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Materialize all eleven measures for every territory, year and property type selectable in the dashboard."""
    cells_table = Table(spark, output_path(spark, output, "dashboard_cells"))
    return cells_table.replace(
        site.build_site_cube(build_derived_star(spark, data_dir))
    )
