"""Test packed seeds against a brute-force index of word n-grams."""

from collections import defaultdict

import pyarrow.compute as pc
import pytest

from deedmart.llm.passages import find_repeated_passages
from deedmart.llm.seeds import (
    anchors_by_document,
    match_seeds,
    packed_seeds,
    seed_layout,
)
from deedmart.storage.scratch import CheckpointScope
from tests.builders import recorded_writes, count_shuffled_rows
from tests.llm.corpus import documents, generate_words


def test_shared_seeds_are_anchored_to_first_occurrence(spark):
    words_by_id = {
        (i - 20) * 3**35: generate_words(90, i, vocabulary=7) for i in range(40)
    }
    words_by_id |= {1: ["alone"] * 30, 2: ["again"] * 30, 3: ["again"] * 9, 4: []}
    ngram_index = defaultdict(list)
    for doc_id, words in sorted(words_by_id.items()):
        for offset in range(len(words) - 3):
            ngram_index[tuple(words[offset : offset + 4])].append((doc_id, offset))
    expected = [
        (*posting, *postings[0])
        for postings in ngram_index.values()
        if postings[0][0] != postings[-1][0]
        for posting in postings
    ]

    docs_df = documents(
        spark, [(doc_id, " ".join(words)) for doc_id, words in words_by_id.items()]
    )
    actual = []
    first_df, second_df = (
        match_seeds(packed_seeds(docs_df, 4, 1, parts=11, wave=wave, waves=2))
        for wave in range(2)
    )
    matched = first_df.union(second_df).toArrow()
    for block in matched["block"].unique():
        for doc_id, anchors in anchors_by_document(
            matched.filter(pc.field("block") == block)
        ):
            actual += [(doc_id, *anchor) for anchor in anchors.T.tolist()]
    assert sorted(actual) == sorted(expected)


def test_seeds_are_packed_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(CheckpointScope, "release", lambda *dfs: None)
    with recorded_writes() as writes:
        assert find_repeated_passages(
            documents(
                spark, [" ".join(generate_words(2000, seed)) for seed in range(10)]
            )
        ).isEmpty()
    assert sum(count_shuffled_rows(write.rows) for write in writes[:3]) < 1000


def test_duplicates_across_small_partitions_do_not_inflate_row_count(
    spark, monkeypatch
):
    monkeypatch.setattr(CheckpointScope, "release", lambda *dfs: None)
    duplicates_df = documents(
        spark, [" ".join(generate_words(200, 1))] * 12
    ).repartition(12)
    with recorded_writes() as writes:
        passages_df = find_repeated_passages(duplicates_df).select(
            "doc_id", "start", "stop", "source_id"
        )
    assert sorted(passages_df.collect()) == [
        (doc_id, 0, 200, 0) for doc_id in range(1, 12)
    ]
    assert sum(spark.read.parquet(write.path).count() for write in writes[:2]) <= 2 * 12


@pytest.mark.parametrize("megabytes", [10, 100, 1000, 10_000])
def test_seed_row_count_grows_at_most_linearly_with_text_size(megabytes):
    total_bytes = megabytes << 20
    num_tasks = max(200, megabytes // 16)
    num_partitions, block_bytes = seed_layout(
        total_bytes, num_tasks, num_tasks, waves=2
    )
    assert (
        num_partitions * max(num_tasks, total_bytes // block_bytes) <= 256 * megabytes
    )
    assert total_bytes / num_partitions <= 8 << 20
