"""Grouped aggregation with exact medians and quantiles, for groups of any size.

Spark's `percentile` holds all distinct values of a group in one task. That works for a commune but does not scale to
a country, so groups are counted first, and only those under a size limit are fully sorted. For larger groups,
histograms, which combine on the map side, narrow the range containing each target rank until it is small enough to
sort. Both strategies give the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
)

from deedmart.operators.joins import HotKeys, join_lookup
from deedmart.operators.sizing import fits_one_task, find_large_groups
from deedmart.session import get_max_group_rows
from deedmart.storage.scratch import CheckpointScope, checkpointed

# A range gets this many histogram bins for every task-sized portion of its values, up to the maximum.
BINS_PER_PORTION = 64
MAX_BINS = 65_536
# Resolution of the log-scale histograms shared by all groups, in bins per doubling of the value.
SHARED_BINS = 128
WEIGHTED_BINS = 4096
# A weighted median averages the values at these cumulative weight shares, so rounding error cannot break a 50% tie.
MEDIAN_SHARE_BOUNDS = (0.499999999, 0.500000001)

_SERIES_KEYS = ["_group", "_column"]
_ROUNDING_FUNCTIONS = ("floor", "ceil")


@dataclass(frozen=True)
class Quantile:
    """The value at position `fraction * (n - 1)` of a column's sorted, finite, non-null values.

    `shift` offsets that position by a number of standard errors, which gives the bounds of a confidence interval.
    """

    column: str
    fraction: float
    shift: float = 0.0

    def position(self, count: str) -> str:
        """Return a SQL expression for the quantile's 0-based position among `count` values."""
        base_position = f"(({count} - 1) * {self.fraction}d)"
        if not self.shift:
            return base_position
        standard_error = f"sqrt({count} * {self.fraction * (1 - self.fraction)}d)"
        return f"greatest(0d, least({count} - 1, {base_position} + {self.shift}d * {standard_error}))"


def median(column: str) -> Quantile:
    return Quantile(column, 0.5)


def aggregate(
    rows: DataFrame,
    by: Sequence[str],
    group_count: int | None = None,
    /,
    **measures: Column | Quantile,
) -> DataFrame:
    """Aggregate like `groupBy(*by).agg(...)`, where each measure is an aggregate column or a `Quantile`.

    `rows` is read several times, so it should come from stored or checkpointed data. Passing the exact `group_count`
    skips the small-group aggregation when every group is large.
    """
    quantiles = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, Quantile)
    }
    other_aggs = [
        measure.alias(name)
        for name, measure in measures.items()
        if name not in quantiles
    ]
    if not quantiles:
        return rows.groupBy(*by).agg(*other_aggs)
    keyed_rows = rows.withColumn("_group", struct(*by) if by else lit(0))
    large_groups = find_large_groups(
        keyed_rows, ["_group"], *other_aggs, _initial_ranges(quantiles).alias("_ranges")
    )
    if large_groups is None:
        return _aggregate_small_groups(rows, by, other_aggs, quantiles).select(
            *by, *measures
        )

    group_quantiles = _compute_quantiles(
        _values(keyed_rows, quantiles),
        large_groups.select("_group", inline("_ranges")),
        quantiles,
    )
    large_group_results = large_groups.join(group_quantiles, "_group", "left").select(
        *[f"_group.{name}" for name in by], *measures
    )
    if not by or (group_count and large_groups.count() == group_count):
        return large_group_results
    small_group_rows = join_lookup(keyed_rows, large_groups, ["_group"], "left_anti")
    return large_group_results.unionByName(
        _aggregate_small_groups(small_group_rows, by, other_aggs, quantiles).select(
            *by, *measures
        )
    )


def aggregate_overlapping(
    rows: DataFrame,
    cell_keys: Sequence[str],
    expand: Callable[[DataFrame], DataFrame],
    by: Sequence[str],
    /,
    **measures: Column | Quantile,
) -> DataFrame:
    """Compute `aggregate(expand(rows), by, ...)`, where `expand` replicates a row for each group containing its cell.

    `expand` must read only the `cell_keys` columns and preserve all others. A measure is a count, a sum or a
    `Quantile`. Unless the input fits in one task, it is pre-aggregated into per-cell totals and histograms over
    shared bins before expansion. Only rows in a bin containing a target rank are then replicated.
    """
    quantiles = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, Quantile)
    }
    additive_aggs = {
        name: measure.alias(name)
        for name, measure in measures.items()
        if name not in quantiles
    }
    if fits_one_task(rows):
        return _aggregate_small_groups(
            expand(rows), by, list(additive_aggs.values()), quantiles
        ).select(*by, *measures)

    cell_totals = rows.groupBy(struct(*cell_keys).alias("_cell")).agg(
        F.count("*").alias("_rows"), *additive_aggs.values()
    )
    expanded = expand(cell_totals.select("*", "_cell.*"))
    memberships = checkpointed(
        expanded.select("_cell", struct(*by).alias("_group"), "_rows", *additive_aggs)
    )
    values = _values(
        rows.withColumn("_group", struct(*cell_keys)), quantiles
    ).withColumnRenamed("_group", "_cell")
    values = values.withColumn("_bin", _log_scale_bin(SHARED_BINS))
    ranges = checkpointed(_find_target_bins(values, memberships, quantiles))
    target_bins = memberships.join(ranges, "_group").selectExpr(
        "_cell", "_bin", *_SERIES_KEYS, "low", "low < high AS varies"
    )
    # No adjacent aggregation uses this join key, so adaptive query execution can split a skewed bin.
    candidates = values.join(target_bins, ["_cell", "_column", "_bin"])
    if ranges.filter(_is_oversized_range(rows)).isEmpty():
        group_quantiles = _extract_quantiles(
            candidates.filter("varies"), ranges, quantiles
        )
    else:
        group_quantiles = _compute_quantiles(
            checkpointed(candidates.select(*_SERIES_KEYS, "value")),
            ranges.drop("_bin"),
            quantiles,
        )
    totals = memberships.groupBy("_group").agg(
        *[F.sum(name).alias(name) for name in ("_rows", *additive_aggs)]
    )
    return totals.join(group_quantiles, "_group", "left").select(
        *[f"_group.{name}" for name in by], *measures
    )


def weighted_median(
    rows: DataFrame, by: Sequence[str], column: str, weight: str
) -> DataFrame:
    """Return each group's weighted median as `column`, using only positive weights. Keys must not be null.

    `rows` is read twice: a histogram finds the bin containing the median, and only that bin's values are sorted.
    """

    def sum_preceding_weights(*partition_keys: str) -> Column:
        return F.sum("weight").over(
            Window.partitionBy(*partition_keys).orderBy("value")
        ) - col("weight")

    values = rows.select(*by, col(column).alias("value"), col(weight).alias("weight"))
    values = values.filter("value IS NOT NULL AND weight > 0").withColumn(
        "_bin", _log_scale_bin(WEIGHTED_BINS)
    )
    bins = values.groupBy(*by, "_bin").agg(
        F.min("value").alias("value"), F.sum("weight").alias("weight")
    )
    target_bins = (
        bins.withColumns(
            {
                "before": sum_preceding_weights(*by),
                "total": F.sum("weight").over(Window.partitionBy(*by)),
            }
        )
        .withColumn("share", explode(lit(list(MEDIAN_SHARE_BOUNDS))))
        .filter("before < share * total")
        .groupBy(*by, "share")
        .agg(
            F.max("_bin").alias("_bin"), expr("min(share * total - before) AS missing")
        )
    )
    candidates = join_lookup(values, checkpointed(target_bins), [*by, "_bin"])
    value_weights = candidates.groupBy(*by, "share", "missing", "value").agg(
        F.sum("weight").alias("weight")
    )
    up_to_target = value_weights.withColumn(
        "before", sum_preceding_weights(*by, "share")
    ).filter("before < missing")
    median_bounds = [
        F.max(when(col("share") == share, col("value")))
        for share in MEDIAN_SHARE_BOUNDS
    ]
    return up_to_target.groupBy(*by).agg((sum(median_bounds) / 2).alias(column))


def _log_scale_bin(bins_per_doubling: int) -> Column:
    """Return a log-scale bin index that is non-decreasing in `value`, for any sign or magnitude."""
    return expr(f"floor(signum(value) * log2(1 + abs(value)) * {bins_per_doubling})")


def _find_target_bins(
    values: DataFrame, memberships: DataFrame, quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Merge each group's cell histograms and return the bins containing a target rank as ranges."""
    partial_aggs = [
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.count("*").alias("size"),
    ]
    merge_aggs = [
        F.min("low").alias("low"),
        F.max("high").alias("high"),
        F.sum("size").alias("size"),
    ]
    cell_histograms = values.groupBy("_cell", "_column", "_bin").agg(*partial_aggs)
    histogram = (
        cell_histograms.join(memberships.select("_cell", "_group"), "_cell")
        .groupBy(*_SERIES_KEYS, "_bin")
        .agg(*merge_aggs)
    )
    series_window = Window.partitionBy(*_SERIES_KEYS)
    ranks = ", ".join(
        _ranks(quantiles, column, "total")
        for column in _get_quantile_columns(quantiles)
    )
    return (
        histogram.withColumn("total", F.sum("size").over(series_window))
        .withColumn(
            "below", F.sum("size").over(series_window.orderBy("_bin")) - col("size")
        )
        .withColumn(
            "ranks",
            expr(
                f"filter(array({ranks})[_column], rank -> rank >= below AND rank < below + size)"
            ),
        )
        .filter("array_size(ranks) > 0")
    )


def _ranks(quantiles: Mapping[str, Quantile], column: str, total: str) -> str:
    """Return a SQL expression for the target ranks of a column's quantiles among `total` values."""
    positions = [
        quantile.position(total)
        for quantile in quantiles.values()
        if quantile.column == column
    ]
    ranks = ", ".join(
        f"{round_fn}({position})"
        for position in positions
        for round_fn in _ROUNDING_FUNCTIONS
    )
    return f"array_distinct(array({ranks}))"


def _get_quantile_columns(quantiles: Mapping[str, Quantile]) -> list[str]:
    return list(dict.fromkeys(quantile.column for quantile in quantiles.values()))


def _interpolate(lower: str, upper: str, position: str) -> Column:
    """Linearly interpolate between the values at the two ranks around a position."""
    interpolated = f"(ceil({position}) - {position}) * {lower} + ({position} - floor({position})) * {upper}"
    return expr(f"if({lower} = {upper}, {lower}, {interpolated})")


def _aggregate_small_groups(
    rows: DataFrame,
    by: Sequence[str],
    other_aggs: Sequence[Column],
    quantiles: Mapping[str, Quantile],
) -> DataFrame:
    """Aggregate groups known to be small. Repartition first, since map-side aggregation does not shrink lists."""
    sorted_arrays = [
        expr(f"sort_array(collect_list(double(`{name}`))) AS `_{name}`")
        for name in _get_quantile_columns(quantiles)
    ]
    quantile_exprs = {}
    for name, quantile in quantiles.items():
        values = f"`_{quantile.column}`"
        position = quantile.position(f"array_size({values})")
        lower, upper = (
            f"get({values}, int({round_fn}({position})))"
            for round_fn in _ROUNDING_FUNCTIONS
        )
        quantile_exprs[name] = _interpolate(lower, upper, position)
    return (
        (rows.repartition(*by) if by else rows)
        .groupBy(*by)
        .agg(*other_aggs, *sorted_arrays)
        .withColumns(quantile_exprs)
    )


def _values(keyed_rows: DataFrame, quantiles: Mapping[str, Quantile]) -> DataFrame:
    """Unpivot the quantile columns to one row per non-null value, with its group and column index."""
    columns = array(
        *[col(name).cast("double") for name in _get_quantile_columns(quantiles)]
    )
    return keyed_rows.select(
        "_group", posexplode(columns).alias("_column", "value")
    ).filter("value IS NOT NULL")


def _initial_ranges(quantiles: Mapping[str, Quantile]) -> Column:
    """Build an aggregate expression for each column's full value range and target ranks.

    A range holds the `size` values from `low` to `high`; `below` of the column's `total` values precede it.
    """
    ranges = []
    for index, column in enumerate(_get_quantile_columns(quantiles)):
        total = f"count(`{column}`)"
        ranges.append(
            f"""struct({index} AS _column, {total} AS total, {_ranks(quantiles, column, total)} AS ranks,
                       double(min(`{column}`)) AS low, double(max(`{column}`)) AS high, 0L AS below, {total} AS size)"""
        )
    return array(*map(expr, ranges))


def _filter_to_ranges(
    values: DataFrame, ranges: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    bounds = ranges.select(*_SERIES_KEYS, "low", "high", "size")
    return join_lookup(values, bounds, _SERIES_KEYS, hot_keys=hot_keys).filter(
        "value BETWEEN low AND high"
    )


def _narrow_ranges(
    values: DataFrame, ranges: DataFrame, max_rows: int, hot_keys: HotKeys
) -> DataFrame:
    """Split each range into bins and return the bins containing a target rank as the new ranges."""
    num_bins = f"least({MAX_BINS}, ceil(size / {max_rows}) * {BINS_PER_PORTION})"
    bin_index = expr(
        f"if(value = high, {num_bins}, floor((value - low) / (high - low) * {num_bins}))"
    )
    histogram = (
        _filter_to_ranges(values, ranges, hot_keys)
        .groupBy(*_SERIES_KEYS, "low", bin_index)
        .agg(
            F.min("value").alias("bin_low"),
            F.max("value").alias("bin_high"),
            F.count("*").alias("bin_size"),
        )
    )
    cumulative_count = F.sum("bin_size").over(
        Window.partitionBy(*_SERIES_KEYS, "low").orderBy("bin_low")
    )
    return (
        histogram.join(ranges, [*_SERIES_KEYS, "low"])
        .withColumn("below", col("below") + cumulative_count - col("bin_size"))
        .selectExpr(
            *_SERIES_KEYS,
            "total",
            "filter(ranks, rank -> rank >= below AND rank < below + bin_size) AS ranks",
            "bin_low AS low",
            "bin_high AS high",
            "below",
            "bin_size AS size",
        )
        .filter("array_size(ranks) > 0")
    )


def _is_oversized_range(rows: DataFrame) -> Column:
    return expr(f"size > {get_max_group_rows(rows.sparkSession)} AND low < high")


def _compute_quantiles(
    values: DataFrame, ranges: DataFrame, quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Compute the quantiles of each `_group` in `ranges`, narrowing oversized ranges first."""
    max_rows = get_max_group_rows(values.sparkSession)
    is_oversized = _is_oversized_range(values)
    hot_keys = HotKeys(values, _SERIES_KEYS)
    with CheckpointScope(values.sparkSession) as checkpoints:
        while not ranges.filter(is_oversized).isEmpty():
            narrowed_ranges = _narrow_ranges(
                values, ranges.filter(is_oversized), max_rows, hot_keys
            )
            ranges = checkpoints.supersede(
                ranges, ranges.filter(~is_oversized).unionByName(narrowed_ranges)
            )
        checkpoints.keep(ranges)
    return _extract_quantiles(
        _filter_to_ranges(values, ranges.filter("low < high"), hot_keys),
        ranges,
        quantiles,
    )


def _extract_quantiles(
    candidates: DataFrame, ranges: DataFrame, quantiles: Mapping[str, Quantile]
) -> DataFrame:
    """Extract quantiles from ranges that are either constant, or small enough to sort their values in `candidates`."""
    sorted_values = candidates.groupBy(*_SERIES_KEYS, "low").agg(
        sort_array(collect_list("value")).alias("sorted")
    )
    values_at_ranks = "transform(ranks, rank -> struct(rank, if(low = high, low, sorted[int(rank - below)]) AS value))"
    ranked = (
        ranges.filter("size > 0")
        .join(sorted_values, [*_SERIES_KEYS, "low"], "left")
        .selectExpr(
            *_SERIES_KEYS, "total", f"inline({values_at_ranks}) AS (rank, value)"
        )
    )

    def interpolate_quantile(quantile: Quantile) -> Column:
        position = f"if(_column = {_get_quantile_columns(quantiles).index(quantile.column)}, {quantile.position('total')}, NULL)"
        lower, upper = (
            f"max(if(rank = {round_fn}({position}), value, NULL))"
            for round_fn in _ROUNDING_FUNCTIONS
        )
        return _interpolate(lower, upper, f"max({position})")

    return ranked.groupBy("_group").agg(
        *[
            interpolate_quantile(quantile).alias(name)
            for name, quantile in quantiles.items()
        ]
    )
