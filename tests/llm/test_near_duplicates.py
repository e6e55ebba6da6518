"""Test near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from deedmart.llm import near_duplicates
from deedmart.llm.minhash import MinHashScheme
from deedmart.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from deedmart.session import create_local_dataframe
from deedmart.storage.scratch import CheckpointScope
from tests.builders import recorded_writes, sum_operator_metric
from tests.llm.corpus import (
    collect_by_id,
    documents,
    edited,
    generate_words,
    split_words,
)


def shingles(words):
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def cluster_brute_force(texts):
    """Return the expected row per text, with its shingle count and the smallest ID in its connected component."""
    sets = [shingles(split_words(text)) for text in texts]
    labels = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if sets[left] and 100 * len(sets[left] & sets[right]) >= 75 * len(
            sets[left] | sets[right]
        ):
            smaller, larger = sorted((labels[left], labels[right]))
            labels = [smaller if label == larger else label for label in labels]
    return {i: (i, len(sets[i]), labels[i], labels[i] == i) for i in range(len(texts))}


def generate_borderline_texts():
    """Generate groups of variants on both sides of the similarity threshold, plus a long transitive chain."""
    rng, texts = random.Random(0), []
    for group in range(6):
        base = generate_words(150, group)
        for variant in range(25):
            texts.append(
                edited(base, rng.sample(range(150), rng.randint(2, 4)), f"m{variant}x")
            )
    chain_words = generate_words(1000, 9)
    texts += [chain_words[start : start + 100] for start in range(0, 500, 10)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_clusters_match_brute_force(spark, either_scale, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_SIDE", 8)
    texts = generate_borderline_texts()
    assert collect_by_id(
        cluster_near_duplicates(documents(spark, texts))
    ) == cluster_brute_force(texts)


def test_handles_edge_case_texts_and_exact_threshold(spark):
    words = generate_words(104, 1)
    other_words = generate_words(104, 2)
    long_words = generate_words(60_000, 3)
    word_lists = [
        words,
        words[:79],
        other_words,
        other_words[:78],
        long_words,
        edited(long_words, {59_999}),
    ]
    texts = [
        None,
        "",
        " \n",
        "a b",
        "A\tB ",
        "a b c",
        "É",
        "é",
        "x " * 9,
        "x " * 5,
        *map(" ".join, word_lists),
    ]
    actual = collect_by_id(cluster_near_duplicates(documents(spark, texts)))
    assert actual == cluster_brute_force(texts)
    assert (actual[11].component_id, actual[13].component_id) == (10, 13)


def test_large_cluster_needs_few_comparisons(spark, monkeypatch):
    original_confirmed = near_duplicates._confirmed
    pair_counts = []

    def count_and_confirm(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    monkeypatch.delattr(near_duplicates, "_links_into_classes")
    rng = random.Random(1)
    base = generate_words(200, 1)
    texts = [
        " ".join(edited(base, rng.sample(range(200), 3), f"c{i}x")) for i in range(600)
    ]
    # These are similar to all the other texts, but never reach the similarity threshold.
    near_misses = [
        " ".join(edited(base, range(5 + i % 20, 190, 23), f"s{i}x")) for i in range(200)
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, [*texts, *[" ".join(base)] * 300, *near_misses])
    )
    assert (
        clusters_df.filter("component_id = 0").count(),
        clusters_df.filter("kept").count(),
    ) == (900, 201)
    assert sum(pair_counts) < 3 * 800


@pytest.mark.parametrize(
    "scheme",
    [MinHashScheme(), MinHashScheme(bits=4, chunks=10, chunk_length=8, chunk_errors=2)],
)
def test_signatures_within_max_distance_always_share_a_key(scheme):
    rng = np.random.default_rng(0)
    signatures = rng.integers(
        2**scheme.bits, size=(300, scheme.length), dtype=np.uint16
    )
    # Worst case: all chunks but one exceed the allowed error count by one.
    errors = np.tile(
        np.arange(scheme.chunk_length) <= scheme.chunk_errors, (300, scheme.chunks, 1)
    )
    errors[np.arange(300), rng.integers(scheme.chunks, size=300), 0] = False
    errors = rng.permuted(errors, axis=2).reshape(300, -1)
    assert (errors.sum(axis=1) == scheme.max_distance).all()
    assert (
        (scheme.keys(signatures) == scheme.keys(signatures ^ errors)).any(axis=1).all()
    )


def test_pairs_at_threshold_are_well_within_max_distance():
    scheme = MinHashScheme()
    hashes = np.random.default_rng(0).integers(2**63, size=(3000, 400), dtype=np.uint64)
    distances = (
        scheme.signatures(list(hashes[:, :350]))
        != scheme.signatures(list(hashes[:, 50:]))
    ).sum(axis=1)
    assert distances.mean() == pytest.approx(scheme.length / 4, rel=0.01)
    assert (
        distances.max() <= scheme.max_distance
        and distances.mean() + 4 * distances.std() < scheme.max_distance
    )


def test_handles_duplicate_rows_null_ids_and_extra_columns(spark):
    docs = documents(
        spark,
        [
            (2, "a b c"),
            (2, "a b c"),
            (2, "z"),
            (7, "a b c"),
            (None, "a b c"),
            (8, None),
        ],
    )
    deduplicated_df = drop_near_duplicates(
        docs.withColumn("kept", lit("mine"))
    ).orderBy("doc_id")
    assert deduplicated_df.collect() == [
        (None, "a b c", "mine"),
        (2, "a b c", "mine"),
        (8, None, "mine"),
    ]
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_bucket_members_are_filtered_to_candidates_only_once(spark, monkeypatch):
    monkeypatch.setattr(CheckpointScope, "release", lambda *args: None)
    with recorded_writes() as writes:
        cluster_near_duplicates(documents(spark, generate_borderline_texts()))
    join_row_counts = [
        sum_operator_metric(w.rows, r".*Join \[doc_id.*LeftSemi")
        for w in writes
        if "key" in w.rows.columns
    ]
    assert np.count_nonzero(join_row_counts) == 1


def test_near_duplicates_are_not_labelled_once_per_shared_key(spark, monkeypatch):
    monkeypatch.setattr(CheckpointScope, "release", lambda *args: None)
    # The most heavily edited variants fall on both sides of the threshold, which keeps their buckets unresolved.
    rng = random.Random(2)
    base = generate_words(150, 2)
    variants = [
        edited(base, rng.sample(range(150), 1 + i % 5), f"c{i}x") for i in range(300)
    ]
    texts = [" ".join(words) for words in variants]
    with recorded_writes() as writes:
        clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert collect_by_id(clusters_df) == cluster_brute_force(texts)
    bucket_dfs = [
        w.rows for w in writes if {"askers", "component_id"} & set(w.rows.columns)
    ]
    join_row_counts = [
        sum_operator_metric(df, r".*Join \[doc_id.*LeftOuter") for df in bucket_dfs
    ]
    assert 0 < max(join_row_counts) < 10 * len(texts)
    assert np.count_nonzero(join_row_counts) <= 3


def test_buckets_are_merged_only_when_it_reduces_candidate_pairs(spark, either_scale):
    high_overlap = {10: [1, 2, 3], 11: [1, 2, 4], 12: [1, 3, 4]}
    centre_only_overlap = {20: [5, 4, 6], 21: [5, 7, 8]}

    def to_member_rows(buckets):
        return sorted(
            (key, doc_id, ids[0], len(ids))
            for key, ids in buckets.items()
            for doc_id in ids
        )

    schema = "key bigint, doc_id bigint, centre bigint, size bigint"
    unmerged_df = create_local_dataframe(
        spark, to_member_rows(high_overlap | centre_only_overlap), schema
    )
    with CheckpointScope(spark) as checkpoints:
        merged = near_duplicates._merge_buckets(unmerged_df, checkpoints).collect()
    assert sorted(merged) == to_member_rows({10: [1, 2, 3, 4]} | centre_only_overlap)
