"""Ranking and lag operators that avoid sorting a whole table or a hot key in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc,
    collect_list,
    desc,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
)

from deedmart.operators.sizing import find_large_groups
from deedmart.storage.scratch import checkpointed


def with_position(rows: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Prepend a 1-based `position` column in ascending `order`. Intended for small, final report outputs."""
    entries = rows.select(
        struct(struct(*order).alias("order"), struct("*").alias("row")).alias("entry")
    )
    sorted_entries = entries.agg(sort_array(collect_list("entry")).alias("entries"))
    return sorted_entries.selectExpr("posexplode(entries)").selectExpr(
        "pos + 1 AS position", "col.row.*"
    )


def top_n(rows: DataFrame, order: Sequence[Column], count: int) -> DataFrame:
    """Return the first `count` rows in ascending `order`, with a `position`. Each task keeps only its local top N."""
    return with_position(rows.orderBy(*order).limit(count), order)


def first_with_runner_up(
    rows: DataFrame, key: Sequence[str], by: str, descending: bool = False
) -> DataFrame:
    """Return the first row per key, sorted on `by`, with the second row's `by` value (if any) as `runner_up`."""
    window = Window.partitionBy(*key).orderBy(desc(by) if descending else asc(by))
    # Filtering on the row number alone lets Spark keep two rows per key before the shuffle.
    top_two = rows.withColumn("_place", row_number().over(window)).filter("_place <= 2")
    with_runner_up = top_two.withColumn(
        "runner_up", lead(by).over(Window.partitionBy(*key).orderBy("_place"))
    )
    return with_runner_up.filter("_place = 1").drop("_place")


def with_previous_row(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add `previous`: a struct of the preceding row's non-key columns, or null for the first row of each key.

    `order` must be unique within a key. `rows` is read several times, so it should be stored or checkpointed.
    When a key is too large for one task, the rows are range partitioned, and each partition's last row
    is copied into the next partition as a possible predecessor.
    """
    previous = lag(struct(*[name for name in rows.columns if name not in key]))
    if find_large_groups(rows, key) is None:
        return rows.withColumn(
            "previous", previous.over(Window.partitionBy(*key).orderBy(*order))
        )

    # Range bounds are sampled rows, so only the last partition can be empty.
    partitioned = checkpointed(
        rows.repartitionByRange(*key, *order).withColumn("_slice", spark_partition_id())
    )
    boundary_rows = (
        partitioned.groupBy("_slice")
        .agg(max_by(struct(*rows.columns), struct(*key, *order)).alias("last"))
        .selectExpr("last.*", "_slice + 1 AS _slice", "true AS _lent")
    )
    return (
        partitioned.withColumn("_lent", lit(False))
        .unionByName(boundary_rows)
        .withColumn(
            "previous",
            previous.over(Window.partitionBy(*key, "_slice").orderBy(*order)),
        )
        .filter("NOT _lent")
        .drop("_slice", "_lent")
    )
