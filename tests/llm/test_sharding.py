"""Histogram sort produces ordered shards of near-equal byte size for any key distribution."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr, lit

from deedmart.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import documents


def texts(count):
    rng = random.Random(0)
    return [f"{i}é" * rng.randrange(1, 12) for i in range(count)]


def assert_balanced(rows, num_shards):
    sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        sizes[row.shard] += len((row.text or "").encode()) + 1
        slots_by_shard[row.shard].append(row.slot)
    target_size = sizes.total() / num_shards
    max_doc_size = max(len((row.text or "").encode()) + 1 for row in rows)
    assert all(
        abs(sizes[shard] - target_size) <= max(max_doc_size, 0.004 * target_size)
        for shard in range(num_shards)
    )
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


@pytest.mark.parametrize(
    "key", ["doc_id", "bigint(pow(doc_id, 5))", "if(doc_id % 3 = 0, 7, -doc_id)", "1"]
)
def test_shards_are_balanced_and_in_key_order(spark, key):
    docs_df = documents(spark, texts(3000)).withColumn("key", expr(key))
    rows = assign_shards(docs_df, 8, col("key")).orderBy("shard", "slot").collect()
    assert_balanced(rows, 8)
    assert [(row.key, row.doc_id) for row in rows] == sorted(
        (row.key, row.doc_id) for row in docs_df.collect()
    )


def test_only_skewed_keys_are_split_across_shards(spark):
    rows = assign_shards(
        documents(spark, texts(4000) * 2 + ["the same text again and again"] * 4000), 8
    ).collect()
    assert_balanced(rows, 8)
    shard_counts = Counter(text for text, _ in {(row.text, row.shard) for row in rows})
    assert [text for text, num_shards in shard_counts.items() if num_shards > 1] == [
        "the same text again and again"
    ]


def test_assigns_slots_to_all_edge_case_rows(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (-(2**63), "x"),
        (2**63 - 1, "y" * 500_000),
    ]
    rows = assign_shards(
        documents(spark, edge_cases).withColumns({"shard": lit("old"), "at": lit(1)}), 8
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(edge_cases)
    assert_balanced(rows, 8)
    assert assign_shards(documents(spark, []), 8).isEmpty()


def test_output_is_partitioned_by_shard(spark, tmp_path):
    write_shards(documents(spark, texts(200)), str(tmp_path / "shards"), 3)
    assert_balanced(spark.read.parquet(str(tmp_path / "shards")).collect(), 3)
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3
