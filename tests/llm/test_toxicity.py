"""Test lexicon matching and learning. All insults and obfuscated spellings are synthetic test data."""

import math
import random

import pytest
from pyspark.sql.functions import lit

from deedmart.llm.toxicity import (
    ENGLISH_LEXICON,
    THRESHOLD,
    Lexicon,
    LexiconMatcher,
    learn_lexicon,
    score_toxicity,
)
from deedmart.session import create_local_dataframe
from tests.llm.corpus import collect_by_id, documents, generate_words

LABEL_SCHEMA = "doc_id bigint, toxic int"
MATCHER = LexiconMatcher(
    Lexicon.of(
        {"loser": 1, "idiot*": 2, "go away": 0.5, "away": 0.25},
        ["idiot proof", "no loser"],
    )
)


@pytest.mark.parametrize(
    ("text", "rate"),
    [
        ("what a LOSER!", 1),
        ("l0s3r, 1o$er", 2),
        ("lоѕеr ｌｏｓｅｒ lo​ser", 3),
        ("closer losers", 0),
        ("loser$$$", 1),
        ("1d10t idiotic", 4),
        ("go\n away", 0.75),
        ("an idiot-proof plan with no loser", 0),
        ("no loser loser, idiot proof idiot", 3),
        ("word " * 399 + "loser", 0.5),
        ("", 0),
    ],
)
def test_score_applies_character_folding_weights_allowlist_and_length_normalisation(
    text, rate
):
    assert MATCHER.score(text) == pytest.approx(1 - math.exp(-rate))


def test_learned_lexicon_classifies_held_out_documents(spark):
    rng = random.Random(0)
    benign_words = ["".join(rng.choices("bdkmnaeou", k=6)) for _ in range(3000)]

    def generate_text(is_toxic):
        words = rng.choices(benign_words, k=60)
        insults = [f"zrak{rng.choice(benign_words)}", rng.choice(["pfuj", "chyx"])]
        return " ".join(words + [rng.choice(insults)] * is_toxic)

    toxic_flags = [doc_id % 5 == 0 for doc_id in range(600)]
    # Duplicates of one toxic document must not add its benign words to the lexicon.
    duplicate_text = "quite rare company pfuj"
    docs_df = documents(
        spark,
        [
            *map(generate_text, toxic_flags),
            *[duplicate_text] * 30,
            "quite rare company",
        ],
    )
    labels = [
        (doc_id, int(label)) for doc_id, label in enumerate(toxic_flags[:400])
    ] + [(600 + i, 1) for i in range(30)]
    scores = collect_by_id(
        score_toxicity(
            docs_df,
            learn_lexicon(docs_df, create_local_dataframe(spark, labels, LABEL_SCHEMA)),
        )
    )
    assert [
        scores[doc_id].score >= THRESHOLD for doc_id in range(400, 600)
    ] == toxic_flags[400:]
    assert scores[630].score < THRESHOLD


def test_lexicon_is_unchanged_without_usable_labels(spark):
    labels_df = create_local_dataframe(
        spark, [(0, None), (None, 1), (9, 1)], LABEL_SCHEMA
    )
    for texts in ([], ["trash", None]):
        assert learn_lexicon(
            documents(spark, texts), labels_df
        ).weights == pytest.approx(ENGLISH_LEXICON.weights)


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "moron"),
        (3, "moron"),
        (None, "moron"),
        (4, "fine " * 300_000 + "moron"),
    ]
    scored = (
        score_toxicity(documents(spark, rows).withColumn("score", lit("mine")))
        .orderBy("doc_id")
        .collect()
    )
    assert [round(row.score, 2) for row in scored] == [0.78, 0, 0, 0.78, 0.78, 0.03]
    assert score_toxicity(documents(spark, [])).isEmpty()
    assert LexiconMatcher(Lexicon.of({})).score("moron") == 0


def test_flags_rare_variant_sharing_prefix_with_toxic_words(spark):
    # These insults and the benign word with the same prefix are synthetic test data.
    toxic = ["grumbax"] * 8 + ["grumbot"] * 8 + ["grumbez", "wozzek"]
    benign = ["grumbuna"] * 30
    docs_df = documents(
        spark,
        [
            " ".join([*generate_words(20, doc_id), word])
            for doc_id, word in enumerate(toxic + benign)
        ],
    )
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + benign))
    ]
    matcher = LexiconMatcher(
        learn_lexicon(docs_df, create_local_dataframe(spark, labels, LABEL_SCHEMA))
    )
    flagged = {word for word in toxic + benign if matcher.score(word) >= THRESHOLD}
    assert flagged == {"grumbax", "grumbot", "grumbez"}
