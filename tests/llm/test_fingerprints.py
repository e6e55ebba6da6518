"""Test closed syncmer fingerprints against their definition and check their similarity properties."""

from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit, xxhash64

from deedmart.llm.fingerprints import (
    CHARACTER_SYMBOLS,
    Syncmers,
    digest,
    likeness,
    shared_positions,
)
from deedmart.llm.ring import lead_in_ring, build_id_ring
from deedmart.session import create_local_dataframe
from tests.llm.corpus import documents, generate_words, uses_python_udf

SYNCMERS = Syncmers()


def compare_fingerprints(spark, left, right, compare_fn, syncmers=SYNCMERS):
    pair_df = create_local_dataframe(spark, [(left, right)], "a string, b string")
    return pair_df.select(
        compare_fn(syncmers.fingerprint(col("a")), syncmers.fingerprint(col("b")))
    ).first()[0]


def test_anchors_are_kmers_with_smallest_smer_at_either_end(spark):
    words = generate_words(600, 1, vocabulary=12)
    padded = [""] * 5 + words + [""] * 5
    smers_df = create_local_dataframe(spark, pairwise(padded), "a string, b string")
    hashes = [row[0] for row in smers_df.select(xxhash64("a", "b")).collect()]
    expected = [
        i
        for i in range(len(padded) - 5)
        if min(hashes[i : i + 5]) in (hashes[i], hashes[i + 4])
    ]

    positions_df = documents(spark, [" ".join(words)]).select(
        SYNCMERS.fingerprint(col("text"))["position"]
    )
    assert positions_df.first()[0] == expected
    assert max(later - earlier for earlier, later in pairwise(expected)) <= 4
    assert not uses_python_udf(positions_df)


def test_shifted_passage_preserves_anchors(spark):
    passage = generate_words(100, 2)
    left = " ".join(generate_words(30, 3) + passage)
    right = " ".join(generate_words(77, 4) + passage + generate_words(50, 5))
    matches = compare_fingerprints(spark, left, right, shared_positions)
    assert len(matches) > 25 and {match.right - match.left for match in matches} == {47}
    assert 0.25 < compare_fingerprints(spark, left, right, likeness) < 0.5


@pytest.mark.parametrize(
    ("left", "right", "expected"),
    [
        (None, "", 1),
        (" \n", None, 1),
        (None, "word", 0),
        ("a", "a", 1),
        ("a", "b", 0),
        ("a " * 9, "a " * 9, 1),
    ],
)
def test_similarity_of_short_and_null_texts(spark, left, right, expected):
    assert compare_fingerprints(spark, left, right, likeness) == expected
    assert compare_fingerprints(
        spark, left, right, lambda a, b: digest(a) == digest(b)
    ) == bool(expected)


def test_last_word_of_long_text_affects_similarity(spark):
    text = " ".join(generate_words(100_000, 6))
    assert 0.999 < compare_fingerprints(spark, text, f"{text}s", likeness) < 1


@pytest.mark.parametrize("syncmers", [SYNCMERS, Syncmers(12, 4, CHARACTER_SYMBOLS)])
def test_similarity_of_text_without_spaces(spark, syncmers):
    text = "".join(chr(0x4E00 + i * 7 % 5000) for i in range(400))
    assert (
        0.8
        < compare_fingerprints(spark, text, text[:200] + text[201:], likeness, syncmers)
        < 1
    )


@pytest.mark.parametrize("ids", [[], [4], [None, -5, 0, 9], [i**3 for i in range(300)]])
def test_ring_pairs_each_document_with_successor_and_wraps_around(spark, ids):
    docs = documents(spark, [(doc_id, str(doc_id)) for doc_id in ids]).withColumn(
        "arc", lit("mine")
    )
    paired = (
        build_id_ring(docs)
        .withColumn("next", lead_in_ring("text"))
        .filter("NOT lent")
        .collect()
    )
    assert {row.doc_id: row.next for row in paired} == dict(
        zip(ids, map(str, ids[1:] + ids[:1]), strict=True)
    )


def test_rows_with_duplicate_ids_each_have_one_successor(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (1, "b"), (2, None)])
    paired = (
        build_id_ring(docs)
        .withColumn("next", lead_in_ring("text"))
        .filter("NOT lent")
        .collect()
    )
    assert sorted(row.next for row in paired) == ["", "a", "a", "b"]
