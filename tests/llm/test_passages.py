"""Passage deduplication removes exact and fuzzy repeats and leaves all other text unchanged."""

import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit

from deedmart.llm.chaining import GAP_COST, Alignment, Match, align_chain, chain_matches
from deedmart.llm.passages import remove_repeated_passages, count_passage_words
from tests.llm.corpus import (
    collect_by_id,
    documents,
    edited,
    generate_words,
    split_words,
)


def run_passage_removal(spark, word_lists):
    deduplicated_df = remove_repeated_passages(
        documents(spark, [" ".join(words) for words in word_lists])
    )
    return collect_by_id(
        deduplicated_df.withColumn("removed", count_passage_words(col("passages")))
    )


def gap_cost(earlier, later):
    return GAP_COST * (later.at - earlier.end + later.source_at - earlier.source_end)


@pytest.mark.parametrize("seed", range(20))
def test_best_chain_score_matches_quadratic_recurrence(seed):
    rng = random.Random(seed)
    matches = sorted(
        Match(*rng.choices(range(300), k=2), rng.randint(1, 20)) for _ in range(60)
    )
    best_scores = {}
    for match in matches:
        predecessors = [
            prev
            for prev in best_scores
            if prev.end <= match.at and prev.source_end <= match.source_at
        ]
        best_scores[match] = match.length + max(
            [0, *(best_scores[prev] - gap_cost(prev, match) for prev in predecessors)]
        )
    chains = list(chain_matches(matches))
    score = sum(match.length for match in chains[0]) - sum(
        gap_cost(*pair) for pair in pairwise(chains[0])
    )
    assert score == pytest.approx(max(best_scores.values()))
    assert sorted(match for chain in chains for match in chain) == matches


def test_alignment_counts_substitutions_insertions_and_deletions():
    source = list(range(100))
    text = [
        -1,
        *source[:20],
        -2,
        *source[21:50],
        -3,
        -4,
        *source[50:70],
        *source[71:],
        -5,
    ]
    assert list(align_chain([Match(6, 5, 10), Match(82, 80, 10)], text, source)) == [
        Alignment(1, 102, 0, 100, 4)
    ]


def test_removes_exact_and_fuzzy_passages_and_keeps_other_text(spark):
    passage = generate_words(200, 1)
    unique = [generate_words(40, seed) for seed in range(10, 22)]
    fuzzy_copy = edited(passage, range(15, 190, 16))
    del fuzzy_copy[100]
    rows = run_passage_removal(
        spark,
        [
            unique[0] + passage + unique[1],
            unique[2] + passage[30:80] + unique[3],
            unique[4] + passage[30:79] + unique[5],
            unique[6] + fuzzy_copy + unique[7],
            passage[:70] + unique[8] + passage[110:],
            unique[9] * 4,
            [word.upper() for word in passage],
        ],
    )
    assert [rows[doc_id].removed for doc_id in range(7)] == [0, 50, 0, 199, 160, 0, 200]
    assert [rows[doc_id].text.split() for doc_id in (1, 3, 4, 6)] == [
        unique[2] + unique[3],
        unique[6] + unique[7],
        unique[8],
        [],
    ]
    assert rows[3].passages == [(40, 239, 0, 40, 240, 12)]


def test_removes_short_passages_with_up_to_20_percent_of_words_edited(spark):
    evenly_spaced_edits = [
        range(step - 1, 56, step) for step in (5, 6, 7, 8, 10) for _ in range(4)
    ]
    random_edits = [
        random.Random(seed).sample(range(8, 52, 2), 6 + seed % 7) for seed in range(21)
    ]
    originals = [generate_words(60, seed) for seed in range(41)]
    # The edits are synthetic.
    rows = run_passage_removal(
        spark, [*originals, *map(edited, originals, evenly_spaced_edits + random_edits)]
    )
    assert [rows[doc_id].removed for doc_id in range(82)] == [0] * 41 + [60] * 41


def test_removes_edited_ends_extending_far_beyond_seeds(spark):
    passage = generate_words(900, 1)
    unique = [generate_words(80, seed) for seed in range(10, 14)]
    # The synthetic edits leave no matching seed in the first or last 200 words.
    fuzzy_copy = edited(passage, {*range(3, 200, 4), *range(700, 897, 4)})
    rows = run_passage_removal(
        spark, [unique[0] + passage + unique[1], unique[2] + fuzzy_copy + unique[3]]
    )
    assert rows[1].passages == [(80, 980, 0, 80, 980, 100)]
    assert rows[1].text.split() == unique[2] + unique[3]


def test_detects_passage_followed_by_long_heavily_edited_suffix(spark):
    passage = generate_words(900, 1)
    # The edits are synthetic.
    rows = run_passage_removal(
        spark, [passage, edited(passage, {30, *range(60, 900, 4)})]
    )
    assert rows[1].passages == [(0, 60, 0, 0, 60, 1)]


def test_removes_passage_when_all_seeds_occur_in_earlier_fragments(spark):
    passage = generate_words(60, 1)
    fragments = [passage[start : start + 30] for start in range(0, 31, 5)]
    rows = run_passage_removal(
        spark,
        [*fragments, generate_words(9, 2) + passage, passage + generate_words(9, 3)],
    )
    assert [rows[doc_id].removed for doc_id in range(9)] == [0] * 8 + [60]


def test_removes_edited_passage_when_all_seeds_occur_in_earlier_fragments(spark):
    passage = generate_words(60, 1)
    fragments = [passage[start : start + 30] for start in range(0, 31, 5)]
    # The edits are synthetic.
    copies = [
        edited(passage, {30}) + generate_words(9, 3),
        edited(passage, range(5, 56, 6)),
    ]
    rows = run_passage_removal(
        spark, [*fragments, generate_words(9, 2) + passage, *copies]
    )
    assert [rows[doc_id].removed for doc_id in range(10)] == [0] * 8 + [60, 60]
    assert rows[8].passages == [(0, 60, 7, 9, 69, 1)]


def test_no_long_ngram_remains_in_multiple_documents(spark, either_scale):
    rng = random.Random(0)
    word_pool = generate_words(1500, 1, vocabulary=30) + ["again"] * 200

    def build_document(doc_id):
        segments = [
            word_pool[start : start + rng.randrange(10, 120)]
            for start in rng.sample(range(1650), 3)
        ]
        return [word for segment in segments for word in [*segment, f"own{doc_id}"]]

    rows = run_passage_removal(spark, [build_document(doc_id) for doc_id in range(150)])
    ngram_doc_counts = Counter()
    for words in (split_words(row.text) for row in rows.values()):
        ngram_doc_counts.update(
            {tuple(words[offset : offset + 50]) for offset in range(len(words) - 49)}
        )
    assert max(ngram_doc_counts.values()) == 1


def test_handles_edge_case_rows_and_empty_input(spark):
    shared_text = "\n".join(generate_words(60, 1))
    long_text = " ".join(generate_words(80_000, 2))
    rows = [
        (1, shared_text),
        (1, shared_text),
        (2, f" é\t{shared_text}\n\nend "),
        (3, None),
        (4, ""),
        (None, shared_text),
    ]
    docs_df = documents(spark, [*rows, (5, long_text), (6, long_text)]).withColumns(
        {"start": lit(0), "passages": lit(0)}
    )
    actual = collect_by_id(remove_repeated_passages(docs_df))
    expected = {
        1: shared_text,
        2: " é\tend ",
        3: None,
        4: "",
        None: shared_text,
        5: long_text,
        6: "",
    }
    assert {doc_id: row.text for doc_id, row in actual.items()} == expected
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
