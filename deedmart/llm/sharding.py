"""Split documents into shards of near-equal byte size using histogram sort.

Splitters come from exact counts rather than sampling. Each pass sums the bytes between candidate boundaries across
all partitions, then places new candidates inside the bins that contain a target quantile. Rows are shuffled only
once, after all splitters are within tolerance.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    get,
    greatest,
    lit,
    octet_length,
    row_number,
    struct,
    xxhash64,
)

from deedmart.llm.columns import MIN_LONG, bisect_by_predicate, long_array
from deedmart.llm.documents import temp_column_name
from deedmart.session import get_shuffle_partitions
from deedmart.storage.scratch import CheckpointScope

PROBES_PER_BIN = 32
# Ranges within a shard only parallelize its sort, so they need not be closely balanced.
RANGE_TOLERANCE = 0.25

SortKey = tuple[int, int]


class Splitter(NamedTuple):
    """A boundary in (key, id) order, with the exact byte and row counts before it."""

    key: SortKey
    bytes_below: int
    rows_below: int


def stored_size(column: str = "text") -> Column:
    """Return the text's size in UTF-8 bytes (0 if null), plus one byte for a separator."""
    return coalesce(octet_length(column), lit(0)).cast("bigint") + 1


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: Column | None = None,
    size: Column | None = None,
    tolerance: float = 0.002,
) -> DataFrame:
    """Add a zero-based `shard` and a contiguous zero-based `slot` within it, ordered by (`key`, `doc_id`).

    `key` is an integer and defaults to a hash of the text, which randomizes the order and co-locates duplicates.
    `size` is a positive integer and defaults to `stored_size`. Each shard boundary is within `tolerance` times the
    shard size of its ideal position, or else at the nearest row boundary. Rows with the same key are split only if
    no key boundary is close enough, so a hot key cannot skew the shards.

    All rows are preserved, and empty input gives empty output. Null keys and ids sort first, and a null size counts
    as 1. Rows with the same key and id get consecutive slots in one shard. Existing `shard` and `slot` columns are
    replaced.
    """
    key = xxhash64("text") if key is None else key
    size = stored_size() if size is None else greatest(size, lit(1))
    sort_key = struct(
        _to_sortable_long(key).alias("key"),
        _to_sortable_long(col("doc_id")).alias("id"),
    )
    ranges_per_shard = math.ceil(
        4 * get_shuffle_partitions(docs.sparkSession) / num_shards
    )
    num_ranges = num_shards * ranges_per_shard
    tolerances = [
        (
            RANGE_TOLERANCE / num_ranges
            if index % ranges_per_shard
            else tolerance / num_shards
        )
        for index in range(num_ranges)
    ]
    with CheckpointScope(docs.sparkSession) as checkpoints:
        sizes_df = checkpoints.store(
            docs.select(sort_key.alias("at"), size.cast("bigint").alias("size"))
        )
        splitters = find_splitters(
            sizes_df,
            [index / num_ranges for index in range(1, num_ranges)],
            tolerances[1:],
        )

    sort_key_col = temp_column_name("at")
    range_col = temp_column_name("range")
    rows_below = [0, *(splitter.rows_below for splitter in splitters)]
    slot_offsets = [
        row_count - rows_below[index - index % ranges_per_shard]
        for index, row_count in enumerate(rows_below)
    ]
    index_in_range = (
        row_number().over(
            Window.partitionBy(range_col).orderBy(
                f"{sort_key_col}.key", f"{sort_key_col}.id"
            )
        )
        - 1
    )
    return (
        docs.withColumn(sort_key_col, sort_key)
        .withColumn(
            range_col,
            _bin_index(col(sort_key_col), [splitter.key for splitter in splitters]),
        )
        .withColumn("shard", floor(col(range_col) / ranges_per_shard).cast("int"))
        .withColumn("slot", get(long_array(slot_offsets), range_col) + index_in_range)
        .drop(sort_key_col, range_col)
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write the documents to a new directory as Parquet, partitioned by shard."""
    assign_shards(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def find_splitters(
    sizes_df: DataFrame, quantiles: Sequence[float], tolerances: Sequence[float]
) -> list[Splitter]:
    """Find a splitter for each ascending byte-weighted quantile, within its tolerance where the rows allow.

    `sizes_df` has columns `at`, a (key, id) struct, and `size`. Each pass collects at most `PROBES_PER_BIN` + 2 bins
    per quantile. Splitters that would fall after the last row are omitted.
    """
    resolved: dict[int, Splitter | None] = {}
    probes: set[SortKey] = set()
    while len(resolved) < len(quantiles):
        bins = _histogram(sizes_df, sorted(probes))
        if not bins:
            return []
        bytes_below = [0, *accumulate(hist_bin.bytes for hist_bin in bins)]
        rows_below = [0, *accumulate(hist_bin.rows for hist_bin in bins)]
        probes = set()
        for index in set(range(len(quantiles))) - resolved.keys():
            target_bytes = quantiles[index] * bytes_below[-1]
            bin_index = bisect_right(bytes_below, target_bytes) - 1
            error, edge = min(
                (abs(bytes_below[edge] - target_bytes), edge)
                for edge in (bin_index, bin_index + 1)
            )
            if error > tolerances[index] * bytes_below[-1] and (
                new_probes := _subdivide_bin(bins[bin_index])
            ):
                probes.update(
                    new_probes,
                    (hist_bin.start for hist_bin in bins[bin_index : bin_index + 2]),
                )
            elif edge < len(bins):
                resolved[index] = Splitter(
                    bins[edge].start, bytes_below[edge], rows_below[edge]
                )
            else:
                resolved[index] = None
    return sorted(splitter for splitter in resolved.values() if splitter)


class _HistogramBin(NamedTuple):
    start: SortKey
    bytes: int
    rows: int
    keys: range
    ids: range


def _to_sortable_long(value: Column) -> Column:
    return coalesce(value.cast("bigint"), lit(MIN_LONG))


def _bin_index(sort_key: Column, boundaries: Sequence[SortKey]) -> Column:
    keys = long_array(key for key, _ in boundaries)
    ids = long_array(doc_id for _, doc_id in boundaries)

    def is_at_or_after_boundary(index: Column) -> Column:
        key = get(keys, index)
        return (key < sort_key["key"]) | (
            (key == sort_key["key"]) & (get(ids, index) <= sort_key["id"])
        )

    return bisect_by_predicate(is_at_or_after_boundary, len(boundaries))


def _histogram(sizes_df: DataFrame, probes: Sequence[SortKey]) -> list[_HistogramBin]:
    """Return the non-empty bins between the sorted probes, in order."""
    starts = [(MIN_LONG, MIN_LONG), *probes]

    def to_bin(row: Row) -> _HistogramBin:
        bin_index, total_bytes, row_count, min_key, max_key, min_id, max_id = row
        return _HistogramBin(
            starts[bin_index],
            total_bytes,
            row_count,
            range(min_key, max_key + 1),
            range(min_id, max_id + 1),
        )

    min_max_aggs = [
        agg_func(f"at.{field}")
        for field in ("key", "id")
        for agg_func in (F.min, F.max)
    ]
    binned_df = sizes_df.withColumn("bin", _bin_index(col("at"), probes))
    return list(
        map(
            to_bin,
            sorted(
                binned_df.groupBy("bin")
                .agg(F.sum("size"), count("*"), *min_max_aggs)
                .collect()
            ),
        )
    )


def _subdivide_bin(hist_bin: _HistogramBin) -> list[SortKey]:
    """Return evenly spaced boundaries across the bin's key range, or across its id range if it has a single key."""

    def get_split_points(values: range) -> range:
        step = -((values.start - values.stop) // PROBES_PER_BIN)
        return range(values.start + step, values.stop, step)

    key_boundaries = [(key, MIN_LONG) for key in get_split_points(hist_bin.keys)]
    return key_boundaries or [
        (hist_bin.keys.start, doc_id) for doc_id in get_split_points(hist_bin.ids)
    ]
