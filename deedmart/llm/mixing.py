"""Block-level mixing of sources to target weights, using only DataFrame functions.

Each source's words are packed into fixed-length blocks. Every output shard samples how many blocks to take from
each source. A source's n-th draw is mapped to a block by a per-epoch pseudorandom permutation, and the draws are
joined to the blocks by index. These steps use only word counts. Texts are read again only by `MixPlan.documents`.

Per-shard counts are multinomial conditioned on the totals, that is, sampled without replacement. With independent
draws, small sources could miss their targets widely and capped sources could exceed their caps.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from deedmart.llm.columns import WHITESPACE_PATTERN, WORD_PATTERN, bind_once, word_count
from deedmart.llm.documents import (
    broadcast_if_small,
    deduplicate_by_id,
    temp_column_name,
)
from deedmart.operators.joins import join_groups
from deedmart.session import get_shuffle_partitions
from deedmart.storage.scratch import CheckpointScope, checkpointed

SWAP_ROUNDS = 20

WeightFunction = Callable[[DataFrame], DataFrame]


def repeating_weights(pattern: Sequence[float]) -> WeightFunction:
    """Assign the weights in `pattern` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        position = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
        return sources.withColumn(
            "weight", get(lit(list(map(float, pattern))), position % len(pattern))
        )

    return assign_weights


def named_weights(weights: DataFrame) -> WeightFunction:
    """Look up weights in a table with one (`source`, `weight`) row per source. Unlisted sources get no weight."""
    return lambda sources: join_groups(
        sources, weights.select("source", "weight"), ["source"]
    )


def permuted(index: Column, size: Column, key: Column) -> Column:
    """Map `index` through the pseudorandom permutation of 0 to `size` - 1 determined by `key`.

    Uses the swap-or-not shuffle: each round pairs up all values, and a hash decides whether to swap each pair. It is
    a bijection for any size and needs no lookup table or sort.
    """

    def apply_round(value: Column, round_key: Column) -> Column:
        def maybe_swap(partner: Column) -> Column:
            return when(
                xxhash64(round_key, greatest(value, partner)) < 0, partner
            ).otherwise(value)

        return bind_once(pmod(pmod(round_key, size) - value, size), maybe_swap)

    round_keys = transform(
        sequence(lit(1), lit(SWAP_ROUNDS)), lambda round_num: xxhash64(key, round_num)
    )
    return aggregate(round_keys, index.cast("bigint"), apply_round)


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. The output has `share` times the corpus word count and uses no word over `max_epochs` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 128
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class MixPlan:
    """The sampling plan for a mix.

    `sources` has each source's `weight`, plus its `source_size` and `target` in words. `packed` has each document's
    `size` and `start` offset in its source's word stream. `slots` is the output layout, mapping each
    (`shard`, `slot`) to a `source`, `epoch` and `block`.
    """

    recipe: MixConfig
    docs: DataFrame
    sources: DataFrame
    packed: DataFrame
    slots: DataFrame

    def pieces(self) -> DataFrame:
        """Join `slots` to their document spans: `doc_id`, `first_word`, `words` and `offset` within the block."""
        length = self.recipe.block_words
        blocks = sequence(
            expr(f"start div {length}"), expr(f"(start + size - 1) div {length}")
        )
        doc_blocks = self.packed.filter("size > 0").withColumn("block", explode(blocks))
        begin = f"greatest(start, block * {length})"
        end = f"least(start + size, (block + 1) * {length})"
        spans = doc_blocks.selectExpr(
            "source",
            "block",
            "doc_id",
            f"{begin} - start AS first_word",
            f"{end} - {begin} AS words",
            f"{begin} - block * {length} AS offset",
        )
        return join_groups(
            self.slots, spans.hint("merge"), ["source", "block"], "inner"
        )

    def usage(self) -> DataFrame:
        """Return per-document usage: `doc_id`, `size`, `source_size`, source `target`, words `taken` and `source`."""
        sampled_counts = (
            self.pieces().groupBy("doc_id").agg(F.sum("words").alias("taken"))
        )
        enriched = join_groups(
            self.packed, broadcast_if_small(self.sources), ["source"]
        )
        return enriched.join(sampled_counts.hint("merge"), "doc_id", "left").selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def documents(self) -> DataFrame:
        """Return the mix with the input columns, one row per document and epoch in which it is sampled.

        Fully sampled documents are unchanged. Partially sampled ones keep only the sampled words, in order.
        Documents without words belong to no block and are excluded.
        """
        copies_col = temp_column_name("copies")
        spans_col = temp_column_name("spans")
        sorted_spans = sort_array(collect_list(struct("first_word", "words")))
        by_epoch = (
            self.pieces().groupBy("doc_id", "epoch").agg(sorted_spans.alias("spans"))
        )
        by_doc = checkpointed(
            by_epoch.groupBy("doc_id").agg(collect_list("spans").alias(copies_col))
        )

        def extract_spans(words: Column) -> Column:
            parts = transform(
                spans_col,
                lambda span: F.slice(words, span["first_word"] + 1, span["words"]),
            )
            return array_join(flatten(parts), "")

        spaced_words = regexp_extract_all(
            "text", lit(f"{WHITESPACE_PATTERN}*{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
        )
        return (
            self.docs.join(broadcast_if_small(by_doc), "doc_id")
            .withColumn(spans_col, explode(copies_col))
            .withColumn("text", bind_once(spaced_words, extract_spans))
            .drop(copies_col, spans_col)
        )


def plan_mix(
    docs: DataFrame, weight_fn: WeightFunction, config: MixConfig = MixConfig()
) -> MixPlan:
    """Plan a mix of `docs` (`doc_id`, `text`, `source`). `weight_fn` adds a `weight` column to the sources table.

    Targets are proportional to weight and capped at `max_epochs` times the source's size, with any excess
    redistributed among the other sources. The amount sampled from a source is within two blocks of its target. The
    plan depends only on the rows and the config, not on row order or partitioning.

    A null text has no words, and a null source is treated as a regular source. Rows are deduplicated with
    `deduplicate_by_id`, rows with a null id are dropped, and other columns are ignored. Empty input yields an empty
    mix.
    """
    docs = deduplicate_by_id(docs.filter("doc_id IS NOT NULL"))
    order = xxhash64(lit(config.seed), "doc_id")
    bucket = shiftright(
        order, 64 - (4 * get_shuffle_partitions(docs.sparkSession)).bit_length()
    )
    doc_sizes = docs.select(
        "doc_id",
        "source",
        word_count().alias("size"),
        order.alias("order"),
        bucket.alias("lane"),
    )
    with CheckpointScope(docs.sparkSession) as scope:
        packed = scope.keep(scope.store(_pack_documents(scope.store(doc_sizes))))
    totals = packed.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = checkpointed(
        _with_block_quotas(_with_targets(weight_fn(totals), config), config)
    )
    return MixPlan(
        config,
        docs,
        sources,
        packed,
        _assign_slots(_shard_counts(sources, config), config),
    )


def _exclusive_prefix_sum(
    column: str, partition_by: Sequence[str], *order_by: str | Column
) -> Column:
    preceding_rows = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(column).over(preceding_rows), lit(0))


def _pack_documents(doc_sizes: DataFrame) -> DataFrame:
    """Compute each document's start offset within its source, with documents sorted by `order`.

    `lane` buckets `order` into ranges so that no task has to sort an entire source.
    """
    buckets = doc_sizes.groupBy("source", "lane").agg(F.sum("size").alias("size"))
    offsets = buckets.select(
        "source",
        "lane",
        _exclusive_prefix_sum("size", ["source"], "lane").alias("lane_start"),
    )
    start = col("lane_start") + _exclusive_prefix_sum(
        "size", ["source", "lane"], "order", "doc_id"
    )
    return join_groups(doc_sizes, offsets, ["source", "lane"]).select(
        "doc_id", "source", "size", start.alias("start")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's `target` word count with the water-filling algorithm.

    The level is the number of words per unit of weight at which the mix reaches its total size. Sources hit their
    caps in order of cap / weight. Each prefix of that order, assumed to be capped, gives an estimate of the level.
    Every estimate is a lower bound, so the maximum is the true level.
    """
    all_rows = Window.partitionBy()
    weighted = sources.withColumn(
        "weight", greatest(col("weight").cast("double"), lit(0.0))
    )
    capped = weighted.withColumn(
        "cap", expr(f"if(weight > 0, source_size * {config.max_epochs}, 0)")
    )
    cap_level = try_divide("cap", "weight")
    words_left = F.sum("source_size").over(
        all_rows
    ) * config.share - _exclusive_prefix_sum("cap", [], cap_level, "source")
    weight_left = F.sum("weight").over(Window.orderBy(cap_level.desc(), desc("source")))
    estimated = capped.withColumn(
        "level", when(col("weight") > 0, try_divide(words_left, weight_left))
    )
    target = least(
        col("cap").cast("double"), col("weight") * F.max("level").over(all_rows)
    )
    return estimated.select("source", "source_size", "weight", target.alias("target"))


def _with_block_quotas(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's block `quota` and a contiguous range of that many sample indices, from `first_ticket`."""
    return (
        sources.withColumn(
            "blocks",
            expr(f"(source_size + {config.block_words - 1}) div {config.block_words}"),
        )
        .withColumn(
            "quota",
            expr(
                "coalesce(bigint(round(try_divide(target, source_size) * blocks)), 0)"
            ),
        )
        .withColumn("first_ticket", _exclusive_prefix_sum("quota", [], "source"))
        .withColumn("tickets", F.sum("quota").over(Window.partitionBy()))
    )


def _shard_counts(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Permute all sample indices and count them by shard and source. Tasks generate the indices in batches."""
    size = config.shard_blocks
    batches = sources.filter("quota > 0").withColumn(
        "bundle", expr(f"explode(sequence(0, quota - 1, {size}))")
    )
    partitioned = batches.repartition(
        get_shuffle_partitions(sources.sparkSession), "source", "bundle"
    )
    samples = partitioned.withColumn(
        "ticket", expr(f"explode(sequence(bundle, least(bundle + {size}, quota) - 1))")
    )
    position = permuted(
        col("first_ticket") + col("ticket"), col("tickets"), lit(config.seed)
    )
    sharded = samples.withColumn("place", position).withColumn(
        "shard", expr(f"place div {size}")
    )
    return sharded.groupBy("shard", "source", "blocks").agg(count("*").alias("draws"))


def _assign_slots(counts: DataFrame, config: MixConfig) -> DataFrame:
    """Number each source's draws across shards, then map each draw to a block and to a slot within its shard."""
    numbered = (
        counts.withColumn(
            "first_draw", _exclusive_prefix_sum("draws", ["source"], "shard")
        )
        .repartition(get_shuffle_partitions(counts.sparkSession), "shard")
        .withColumn("first_slot", _exclusive_prefix_sum("draws", ["shard"], "source"))
        .withColumn("shard_size", F.sum("draws").over(Window.partitionBy("shard")))
        .withColumn("draw", expr("explode(sequence(0, draws - 1))"))
        .withColumn("epoch", expr("(first_draw + draw) div blocks"))
    )
    seed = lit(config.seed)
    slot = permuted(
        expr("first_slot + draw"), col("shard_size"), xxhash64(seed, "shard")
    )
    block = permuted(
        expr("(first_draw + draw) % blocks"),
        col("blocks"),
        xxhash64(seed, "source", "epoch"),
    )
    return numbered.select(
        "shard", slot.alias("slot"), "source", "epoch", block.alias("block")
    )
