"""Iterative sigma clipping on a log scale: drop values far from their group's mean until convergence."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, ln

from deedmart.operators.joins import HotKeys, join_lookup
from deedmart.storage.scratch import CheckpointScope

# Relative tolerance on the threshold, so a value exactly on the boundary is kept despite floating-point rounding.
TOLERANCE = 1e-9


def clip_outliers(
    df: DataFrame, keys: Sequence[str], column: str, num_stddevs: float
) -> DataFrame:
    """Sigma-clip `column` within each group. Values must be positive and grouping keys must not be null.

    Returns each group's number of `candidates`, how many were `kept`, the number of `passes` that dropped any, and
    the `lowest` and `highest` value kept. `df` is scanned several times, so it should be stored or checkpointed.

    Groups are never collected. Clipping only removes the tails, so a group's state is one row: the remaining
    range and its moments. Each pass joins that row to the original values and aggregates them map-side.
    Log values are shifted by a per-group `pivot` to keep rounding error small relative to the group's spread.
    """

    def is_inlier_sql(name: str) -> str:
        return f"abs(ln({name}) - pivot - mean) <= {num_stddevs * (1 + TOLERANCE)!r}d * deviation"

    values = df.select(*keys, col(column).alias("value"))
    hot_keys = HotKeys(values, keys)
    range_aggs = [
        count("*").alias("kept"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
    ]
    moment_aggs = [
        expr("avg(ln(value) - pivot) AS mean"),
        expr("stddev_pop(ln(value) - pivot) AS deviation"),
    ]
    converged = expr(
        f"lowest = highest OR ({is_inlier_sql('lowest')} AND {is_inlier_sql('highest')})"
    )

    def compute_group_stats(group_values: DataFrame) -> DataFrame:
        grouped = group_values.withColumn("pivot", ln("lowest")).groupBy(
            *keys, "candidates", "passes", "pivot"
        )
        return grouped.agg(*range_aggs, *moment_aggs)

    with CheckpointScope(df.sparkSession) as scope:
        initial_stats = scope.store(
            values.groupBy(*keys)
            .agg(*range_aggs)
            .selectExpr("*", "kept AS candidates", "0 AS passes")
        )
        stats = scope.supersede(
            initial_stats,
            compute_group_stats(
                join_lookup(values, initial_stats, keys, hot_keys=hot_keys)
            ),
        )
        while not stats.filter(~converged).isEmpty():
            active_values = join_lookup(
                values, stats.filter(~converged), keys, hot_keys=hot_keys
            )
            inliers = active_values.filter(
                f"value BETWEEN lowest AND highest AND {is_inlier_sql('value')}"
            )
            updated_stats = compute_group_stats(
                inliers.withColumn("passes", col("passes") + 1)
            )
            stats = scope.supersede(
                stats, stats.filter(converged).unionByName(updated_stats)
            )
        return scope.keep(stats).select(
            *keys, "candidates", "kept", "passes", "lowest", "highest"
        )
