"""Data profiling for the raw, untyped source. Does not require a built warehouse."""

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    lit,
    map_filter,
    map_from_arrays,
    when,
)

from deedmart.models.staging import TYPED_COLUMNS, find_missing_columns
from deedmart.operators.joins import join_groups
from deedmart.session import create_local_dataframe
from deedmart.storage.scratch import checkpointed

logger = logging.getLogger(__name__)

# Label for lines with a null property type.
BARE_LAND_LABEL = "(non bâti)"
# 2^14 registers give a standard error of 0.8% and use 16 kB per HyperLogLog sketch.
SKETCH_LG_REGISTERS = 14


def _lines_per_transfer() -> Column:
    return expr("line_count / greatest(transfer_count, 1) AS lines_per_transfer")


def volume_profile(raw: DataFrame) -> DataFrame:
    """Return one row with the line and distinct transfer counts, their ratio, and the min and max date strings."""
    return raw.agg(
        count("*").alias("line_count"),
        count_distinct("id_mutation").alias("transfer_count"),
        F.min("date_mutation").alias("first_date"),
        F.max("date_mutation").alias("last_date"),
    ).select("*", _lines_per_transfer())


def type_frequency(raw: DataFrame) -> DataFrame:
    """Count lines per property type, treating a null type as bare land."""
    return raw.groupBy(
        coalesce("type_local", lit(BARE_LAND_LABEL)).alias("type_local")
    ).count()


def top_natures(raw: DataFrame, limit: int = 8) -> DataFrame:
    """Return the most frequent `nature_mutation` values with their line counts. Null counts as a separate value."""
    nature_counts = raw.groupBy("nature_mutation").count()
    return nature_counts.orderBy(
        desc("count"), asc_nulls_last("nature_mutation")
    ).limit(limit)


def profile_source(raw: DataFrame) -> DataFrame:
    """Profile the source's columns, volume, date range, types and natures as (section, label, amount) rows.

    Missing columns that staging requires are logged and profiled as all null.
    """
    column_names = create_local_dataframe(
        raw.sparkSession, [(name,) for name in raw.columns], "name string"
    )
    if missing := find_missing_columns(raw):
        logger.warning(
            "Staging needs column(s) that the source lacks: %s", ", ".join(missing)
        )
        raw = raw.withColumns({name: lit(None).cast("string") for name in missing})
    sections = [
        column_names.selectExpr(
            "'column' AS section", "name AS label", "double(NULL) AS amount"
        ),
        volume_profile(raw).selectExpr(
            """stack(5, 'volume', 'lines', double(line_count),
                        'volume', 'transfers', double(transfer_count),
                        'volume', 'lines_per_transfer', lines_per_transfer,
                        'first_date', first_date, NULL,
                        'last_date', last_date, NULL)"""
        ),
        type_frequency(raw).selectExpr("'type'", "type_local", "double(count)"),
        top_natures(raw).selectExpr("'nature'", "nature_mutation", "double(count)"),
    ]
    return reduce(DataFrame.union, sections)


def coverage_by_department(raw: DataFrame, departments: DataFrame) -> DataFrame:
    """Return volumes per department and extract year, including unknown codes and known departments with no lines."""
    group_keys = ["code_departement", "millesime"]
    counts = checkpointed(
        raw.groupBy(*group_keys).agg(
            count("*").alias("line_count"),
            count_distinct("id_mutation").alias("transfer_count"),
            count_distinct("code_commune").alias("commune_count"),
        )
    )
    expected = departments.withColumn(
        "years", counts.agg(collect_set("millesime")).scalar()
    ).selectExpr("code_departement", "explode(years) AS millesime", "true AS known")
    defaults = {
        "known": False,
        "line_count": 0,
        "transfer_count": 0,
        "commune_count": 0,
    }
    return (
        join_groups(expected, counts, group_keys, "full")
        .fillna(defaults)
        .select("*", _lines_per_transfer())
    )


def approx_volume_profile(raw: DataFrame) -> DataFrame:
    """Count lines and estimate distinct transfers and parcels, per extract year and overall (null `millesime`).

    Only sketches are shuffled, and the overall row merges the yearly sketches instead of rescanning the source.
    """
    id_columns = {"transfer_count": "id_mutation", "parcel_count": "id_parcelle"}
    # Hash the values first because HyperLogLog sketches ignore empty strings.
    sketches = [
        hll_sketch_agg(
            expr(f"if({column} IS NULL, NULL, xxhash64({column}))"), SKETCH_LG_REGISTERS
        ).alias(name)
        for name, column in id_columns.items()
    ]
    yearly = raw.groupBy("millesime").agg(count("*").alias("line_count"), *sketches)
    overall = yearly.agg(
        F.sum("line_count").alias("line_count"),
        *[hll_union_agg(name).alias(name) for name in id_columns],
    )
    return (
        yearly.unionByName(overall.fillna(0, "line_count"), allowMissingColumns=True)
        .withColumns({name: hll_sketch_estimate(name) for name in id_columns})
        .select("*", _lines_per_transfer())
    )


def unreadable_lines(raw: DataFrame) -> DataFrame:
    """Return raw lines with values that fail to cast. `unreadable` maps each failing column to its raw value."""
    failed_values = [
        when(isnull(parse(name)), col(name)) for name, parse in TYPED_COLUMNS.items()
    ]
    failures_by_column = map_from_arrays(
        lit(list(TYPED_COLUMNS)), array(*failed_values)
    )
    return raw.filter(isnotnull(coalesce(*failed_values))).withColumn(
        "unreadable", map_filter(failures_by_column, lambda _, value: isnotnull(value))
    )


def cast_failures(raw: DataFrame, malformed: DataFrame) -> DataFrame:
    """Count nulls and cast failures per extract year and typed column. `malformed` comes from `unreadable_lines`."""
    group_keys = ["millesime", "column_name"]
    null_counts = (
        raw.groupBy("millesime")
        .agg(
            count("*").alias("line_count"),
            *[count_if(isnull(name)).alias(name) for name in TYPED_COLUMNS],
        )
        .unpivot(
            ["millesime", "line_count"],
            list(TYPED_COLUMNS),
            "column_name",
            "null_count",
        )
    )
    failure_counts = (
        malformed.select(
            "millesime", explode("unreadable").alias("column_name", "text")
        )
        .groupBy(*group_keys)
        .agg(
            count("*").alias("unreadable_count"),
            count_distinct("text").alias("distinct_unreadable"),
            F.min("text").alias("example"),
        )
    )
    return null_counts.join(failure_counts, group_keys, "left").fillna(0)
