"""Test that data mixing meets per-source targets, respects the epoch cap and is deterministic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from deedmart.llm.mixing import (
    MixConfig,
    named_weights,
    permuted,
    plan_mix,
    repeating_weights,
)
from deedmart.session import create_local_dataframe
from tests.llm.corpus import collect_by_id, uses_python_udf

SCHEMA = "doc_id bigint, text string, source string"
RECIPE = MixConfig(block_words=16, shard_blocks=50)
WEIGHTS = repeating_weights([5, 2, 1])


@pytest.fixture(scope="module")
def docs(spark):
    """Build sources of 300, 3,000, 9,000 and 700 words. Each word is unique and prefixed with its document ID."""
    rng, rows = random.Random(0), []
    for source, remaining in {"B": 300, "a": 3000, "é": 9000, None: 700}.items():
        while remaining:
            size = min(remaining, rng.randrange(1, 90))
            rows.append(
                (
                    len(rows),
                    " ".join(f"{len(rows)}:{position}" for position in range(size)),
                    source,
                )
            )
            remaining -= size
    return create_local_dataframe(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, WEIGHTS, RECIPE)


def test_redistributes_excess_over_caps_and_meets_targets(mix):
    usage_df = mix.usage()
    targets = {"B": 900, "a": 20_000 / 3, "é": 10_000 / 3, None: 2100}
    words_per_source = Counter()
    for row in usage_df.collect():
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken <= 3 * row.size
        words_per_source[row.source] += row.taken
    assert (words_per_source["B"], words_per_source[None]) == (900, 2100)
    assert words_per_source == pytest.approx(targets, abs=2 * RECIPE.block_words)
    assert not uses_python_udf(usage_df)


def test_shards_are_full_and_mixed(mix):
    slots = mix.slots.collect()
    assert sorted(row.shard * RECIPE.shard_blocks + row.slot for row in slots) == list(
        range(len(slots))
    )
    assert len({(row.source, row.epoch, row.block) for row in slots}) == len(slots)
    source_blocks_per_shard = Counter(row.shard for row in slots if row.source == "a")
    full_shard_counts = [
        source_blocks_per_shard[shard]
        for shard in range(len(slots) // RECIPE.shard_blocks)
    ]
    assert len(set(full_shard_counts)) > 3 and all(
        13 <= count <= 38 for count in full_shard_counts
    )


def test_output_word_counts_match_reported_usage(mix):
    mixed_df = mix.documents()
    word_counts = Counter(
        word for row in mixed_df.collect() for word in row.text.split()
    )
    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    assert words_per_doc == {
        row.doc_id: row.taken for row in mix.usage().collect() if row.taken
    }
    assert max(word_counts.values()) == 3
    assert not uses_python_udf(mixed_df)


def test_plan_is_independent_of_partitioning(spark, docs, mix):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 9)
    try:
        repartitioned_usage = collect_by_id(
            plan_mix(docs.repartition(5), WEIGHTS, RECIPE).usage()
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    assert repartitioned_usage == collect_by_id(mix.usage())


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_indices_are_permuted(spark, size):
    permutation = [
        row[0]
        for row in spark.range(size)
        .select(permuted(col("id"), lit(size), lit(5)))
        .collect()
    ]
    assert sorted(permutation) == list(range(size))
    assert sum(new_index == index for index, new_index in enumerate(permutation)) <= 5


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, " a\tb\n", "s")] * 2,
        (2, None, "s"),
        (3, "", "mute"),
        (None, "x", "s"),
        (4, "y z", "t"),
    ]
    docs = create_local_dataframe(
        spark, [*rows, (5, "long " * 20_000, "s")], SCHEMA
    ).withColumn("size", lit("mine"))
    weights = named_weights(
        create_local_dataframe(
            spark, [("s", 1), ("mute", 9)], "source string, weight int"
        )
    )
    mix = plan_mix(docs, weights, MixConfig(share=9, max_epochs=2))
    assert {
        doc_id: row.taken for doc_id, row in collect_by_id(mix.usage()).items()
    } == {1: 4, 2: 0, 3: 0, 4: 0, 5: 40_000}
    assert (
        mix.documents().filter("doc_id < 5").collect()
        == [(1, " a\tb\n", "s", "mine")] * 2
    )
    assert (
        plan_mix(create_local_dataframe(spark, [], SCHEMA), WEIGHTS).usage().isEmpty()
    )
