"""Joins that keep partitions balanced when join keys are skewed."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from deedmart.operators.sizing import fits_broadcast
from deedmart.session import get_max_broadcast_bytes, get_shuffle_partitions
from deedmart.storage.scratch import checkpointed

# Maximum number of keys that Spark's frequent-items sketch can track.
SKETCH_CAPACITY = 1_000_000

_FILTERING_JOIN_TYPES = ("left_semi", "left_anti")


class HotKeys:
    """Detect key values with more rows than half an average shuffle partition. `rows` should be materialized.

    Detection runs lazily, in a single pass for all keys. Chained or iterative joins can then be salted without
    evaluating their intermediate inputs to measure skew.
    """

    def __init__(self, rows: DataFrame, *keys: Sequence[str]):
        self._rows = rows
        self._hashes = {
            tuple(key): "xxhash64({})".format(", ".join(f"`{name}`" for name in key))
            for key in keys
        }

    @cached_property
    def _pieces(self) -> dict[tuple[str, ...], dict[int, int]]:
        max_salts = min(
            2 * get_shuffle_partitions(self._rows.sparkSession), SKETCH_CAPACITY
        )
        max_items_tracked = min(max(10 * max_salts, 10_000), SKETCH_CAPACITY)
        sketches = [
            f"approx_top_k({hash_expr}, {max_salts}, {max_items_tracked})"
            for hash_expr in self._hashes.values()
        ]
        total, *top_items_per_key = self._rows.selectExpr("count(*)", *sketches).first()
        return {
            key: {
                key_hash: math.ceil(count / total * max_salts)
                for key_hash, count in top_items
                if count * max_salts > total
            }
            for key, top_items in zip(self._hashes, top_items_per_key, strict=True)
        }

    def salts(self, on: Sequence[str]) -> Column | None:
        """Return each row's salt bucket count for the longest key contained in `on`, or None if it has no skew."""
        key = max((key for key in self._hashes if set(key) <= set(on)), key=len)
        salt_counts = self._pieces[key]
        hash_expr = self._hashes[key]
        if not salt_counts:
            return None
        hot_hashes = ", ".join(f"{key_hash}L" for key_hash in salt_counts)
        map_entries = ", ".join(
            f"{key_hash}L, {n}" for key_hash, n in salt_counts.items()
        )
        return expr(
            f"if({hash_expr} IN ({hot_hashes}), map({map_entries})[{hash_expr}], 1)"
        )


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Join a large DataFrame to a lookup with few rows per key. `how` is inner, left, left_semi or left_anti.

    The lookup is broadcast if its source files are small. Otherwise both sides are shuffled, and hot keys are
    salted. Adaptive query execution (AQE) is not enough: it skips skew join optimization when an aggregation
    on the same key comes directly before or after the join. Unless `rows` is cheap to read, pass the
    `hot_keys` of its materialized source table.
    """
    columns = rows.columns + (
        []
        if how in _FILTERING_JOIN_TYPES
        else [name for name in lookup.columns if name not in on]
    )
    if fits_broadcast(lookup):
        lookup = broadcast(lookup)
    elif (salt_count := (hot_keys or HotKeys(rows, on)).salts(on)) is not None:
        # Salting by input partition also spreads identical rows, and is deterministic across task retries.
        rows = rows.withColumn("_salt", spark_partition_id() % salt_count)
        lookup = lookup.withColumn("_salt", explode(sequence(lit(0), salt_count - 1)))
        on = [*on, "_salt"]
    return rows.join(lookup, list(on), how).select(*columns)


def anti_join(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], hot_keys: HotKeys | None = None
) -> DataFrame:
    """Anti join wide, materialized `rows`, most of which have no match. Join key types must match on both sides.

    If `keys` is too large to broadcast, a Bloom filter of bounded size is broadcast instead. Definite non-matches
    skip the shuffle; only possible matches are read again and shuffled for the exact join.
    """
    num_words = get_max_broadcast_bytes(rows.sparkSession) // 8
    if fits_broadcast(keys) or num_words < 1:
        return join_lookup(rows, keys, on, "left_anti", hot_keys)
    hash_expr = "xxhash64({})".format(", ".join(f"`{name}`" for name in on))
    word_index = expr(f"shiftrightunsigned({hash_expr}, 18) % {num_words}")
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = checkpointed(
        keys.groupBy(word_index.alias("_word")).agg(
            expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    joined = rows.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    is_definite_miss = expr(f"(({bit_mask}) & ~coalesce(_bits, 0L)) != 0")
    unmatched, possible_matches = (
        joined.filter(condition).select(*rows.columns)
        for condition in (is_definite_miss, ~is_definite_miss)
    )
    return unmatched.union(
        join_lookup(possible_matches, keys, on, "left_anti", hot_keys)
    )


def join_groups(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join two aggregated DataFrames on their grouping columns using null-safe equality.

    Without grouping columns `right` is a grand total: its one row is attached as a scalar subquery.
    """
    value_columns = [name for name in right.columns if name not in on]
    if not on:
        total = right.select(struct(*value_columns)).scalar()
        return left.withColumn("_total", total).select(*left.columns, "_total.*")
    renamed = right.withColumnsRenamed({name: f"_right_{name}" for name in on})
    joined = left.join(
        renamed, expr(" AND ".join(f"`{name}` <=> `_right_{name}`" for name in on)), how
    )
    if how in _FILTERING_JOIN_TYPES:
        return joined
    return joined.select(
        *[_output_join_key(name, how) if name in on else name for name in left.columns],
        *value_columns,
    )


def _output_join_key(name: str, how: str) -> Column | str:
    return coalesce(name, f"_right_{name}").alias(name) if how == "full" else name
