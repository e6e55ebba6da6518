"""Entry points that build the models from a data directory. Materialized tables are written under `output`."""

from pyspark.sql import DataFrame, SparkSession

from deedmart.datasets import (
    build_derived_star,
    output_path,
    read_raw_lines,
    read_table,
    staged_lines,
)
from deedmart.models import commune_history as history
from deedmart.models import fact, staging
from deedmart.models.rules import DEFAULT_RULES, Rules
from deedmart.models.star import DIM_COMMUNE, DIM_DATE, FACT_TABLE, DIM_PROPERTY_TYPE
from deedmart.session import run_concurrently
from deedmart.storage.scratch import checkpointed
from deedmart.storage.table import Table


def _publish(df: DataFrame, output: str | None, table_name: str) -> DataFrame:
    return Table(
        df.sparkSession, output_path(df.sparkSession, output, table_name)
    ).replace(df)


def _load_commune_history(spark: SparkSession, data_dir: str) -> DataFrame:
    register = read_table(spark, data_dir, "commune_register")
    return checkpointed(
        history.build_commune_history(
            register, read_table(spark, data_dir, "commune_events")
        )
    )


def stage_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw lines to the staging schema and register them as the view `stg_mutations`."""
    return staging.publish_staging(read_raw_lines(spark, data_dir))


def collapse_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate dwelling lines to one row per transfer, without filtering on dwelling count, nature or price."""
    return fact.collapse_to_sale(fact.filter_dwellings(staged_lines(spark, data_dir)))


def fact_sales(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Overwrite the fact table with one row per single-dwelling market sale."""
    return _publish(build_derived_star(spark, data_dir, rules).fact, output, FACT_TABLE)


def build_commune_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the commune dimension with each commune's activity statistics and merger flag."""
    return _publish(build_derived_star(spark, data_dir).communes, output, DIM_COMMUNE)


def build_date_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the date dimension with every day of the years that the sales span."""
    return _publish(build_derived_star(spark, data_dir).dates, output, DIM_DATE)


def build_type_dimension(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite the property type dimension with each type's label and display order."""
    return _publish(
        build_derived_star(spark, data_dir).types, output, DIM_PROPERTY_TYPE
    )


def wide_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales and their dimensions as one denormalized table for analysts."""
    return build_derived_star(spark, data_dir).wide()


def retained_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all source lines for each sale in the fact table."""
    star = build_derived_star(spark, data_dir)
    return fact.retained_sale_lines(star.lines, star.fact)


def commune_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the register's mergers and renamings into the slowly changing commune dimension."""
    return history.merge_commune_events(
        read_table(spark, data_dir, "commune_register"),
        read_table(spark, data_dir, "commune_events"),
        output_path(spark, output, "dim_commune_history"),
    )


def sales_with_commune_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each sale's commune name as of the sale date."""
    sales, commune_versions = run_concurrently(
        spark,
        lambda: build_derived_star(spark, data_dir).sales(
            "id_mutation", "date_key", "commune_key"
        ),
        lambda: _load_commune_history(spark, data_dir),
    )
    return history.sales_with_commune_as_of(sales, commune_versions)


def commune_successors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve merger chains to map each commune to its current successor."""
    return history.resolve_commune_successors(_load_commune_history(spark, data_dir))
