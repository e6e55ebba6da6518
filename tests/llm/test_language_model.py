"""Test the partitioned Katz backoff model against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from deedmart.llm import partitioned
from deedmart.llm.language_model import KatzModel
from deedmart.llm.ordered import SortedGroups, lookup_sorted
from deedmart.storage.scratch import CheckpointScope
from tests.builders import recorded_writes
from tests.llm.corpus import collect_by_id, documents, split_words

# Words never contain spaces, so these sentinel tokens cannot collide with real words.
START, END, UNKNOWN = " start", " end", " unknown"


class ReferenceKatzModel:
    def __init__(self, texts, order, min_long_count):
        self.order = order
        self.min_long_count = min_long_count
        self.followers = defaultdict(Counter)
        for text in texts:
            for history, word in self.events(text):
                for length in range(order):
                    self.followers[history[len(history) - length :]][word] += 1
        self.tallies = defaultdict(Counter)
        for history, counts in self.followers.items():
            self.tallies[len(history)].update(counts.values())
        singletons = self.tallies[0][1]
        doubletons = self.tallies[0][2]
        self.unseen_words = max(
            1, singletons * (singletons - 1) / (2 * (doubletons + 1))
        )
        self.explicit = cache(self._explicit)

    def events(self, text):
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        return [
            (tuple(tokens[i - self.order + 1 : i]), tokens[i])
            for i in range(self.order - 1, len(tokens))
        ]

    def discount(self, history, count):
        count_freqs = self.tallies[len(history)]
        if count > 5 or not count_freqs[1] or 6 * count_freqs[6] == count_freqs[1]:
            return 1
        correction = 6 * count_freqs[6] / count_freqs[1]
        factor = (
            (count + 1) * count_freqs[count + 1] / (count * count_freqs[count])
            - correction
        ) / (1 - correction)
        return factor if 0 < factor < 1 else 1

    def _explicit(self, history):
        counts = self.followers.get(history, Counter())
        cutoff = self.min_long_count if len(history) > 1 else 1
        discounted = {
            word: count * self.discount(history, count)
            for word, count in counts.items()
            if count >= cutoff
        }
        total = counts.total() + (sum(discounted.values()) >= counts.total())
        return {word: mass / total for word, mass in discounted.items()}

    def probability(self, history, word):
        explicit_probs = self.explicit(history)
        if word in explicit_probs:
            return explicit_probs[word]
        leftover_mass = 1 - sum(explicit_probs.values())
        if not history:
            return leftover_mass / self.unseen_words
        lower_order_mass = 1 - sum(
            self.probability(history[1:], seen_word) for seen_word in explicit_probs
        )
        return leftover_mass / lower_order_mass * self.probability(history[1:], word)

    def score(self, text):
        return sum(math.log10(self.probability(*event)) for event in self.events(text))


def generate_zipf_texts(count, seed):
    rng = random.Random(seed)
    words = [f"w{rank}" for rank in range(900)]
    weights = [1 / rank**1.2 for rank in range(1, 901)]
    return [
        " ".join(rng.choices(words, weights, k=rng.randrange(60))) for _ in range(count)
    ]


@pytest.mark.parametrize(("order", "min_long_count"), [(1, 1), (3, 2), (4, 1)])
def test_scores_match_reference_model(spark, order, min_long_count):
    train_texts = [
        *generate_zipf_texts(150, 1),
        None,
        "",
        " \t\n",
        "W0 É é\vw1",
        "w0 " * 3000,
    ]
    texts = [*train_texts, *generate_zipf_texts(40, 2), "never seen before"]
    model = KatzModel.fit(
        documents(spark, train_texts), order, min_long_count, task_tokens=1500
    )
    scored = collect_by_id(model.score(documents(spark, texts), waves=2))
    reference = ReferenceKatzModel(train_texts, order, min_long_count)

    counts = reference.followers[()]
    assert model.parts > 3
    assert (model.estimator.tokens, model.estimator.distinct_tokens) == (
        counts.total(),
        len(counts),
    )
    for doc_id, text in enumerate(texts):
        freqs = [counts[word] for word in [*split_words(text), END]]
        baseline = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in freqs
        )
        assert scored[doc_id][1:] == pytest.approx(
            (len(freqs), sum(map(bool, freqs)), baseline, reference.score(text))
        )


def test_singleton_trigrams_are_kept_by_default(spark):
    texts = generate_zipf_texts(60, 4)
    docs = documents(spark, texts)
    reference = ReferenceKatzModel(texts, 3, 1)
    scored = collect_by_id(KatzModel.fit(docs).score(docs, waves=1))
    assert [scored[doc_id].score for doc_id in range(60)] == pytest.approx(
        list(map(reference.score, texts))
    )


def test_reference_model_probabilities_sum_to_one_per_context():
    model = ReferenceKatzModel(generate_zipf_texts(60, 3), 3, 2)
    for history in [
        (START, START),
        (START, "w0"),
        ("w0", "w0"),
        ("w7", "w1"),
        (UNKNOWN, "w2"),
        ("w0", UNKNOWN),
    ]:
        seen_mass = sum(
            model.probability(history, word) for word in model.followers[()]
        )
        assert seen_mass + model.unseen_words * model.probability(
            history, UNKNOWN
        ) == pytest.approx(1)


def test_empty_model_scores_every_row_as_out_of_vocabulary(spark):
    model = KatzModel.fit(documents(spark, []), order=2)
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, None)])
    docs = docs.withColumns({"block": lit(1), "score": lit("x")})
    assert Counter(map(tuple, model.score(docs, waves=1).collect())) == {
        (1, 3, 0, 0, 0): 2,
        (None, 1, 0, 0, 0): 1,
    }
    assert model.score(documents(spark, []), waves=1).isEmpty()


def test_training_on_empty_texts_reserves_mass_for_unseen_words(spark):
    model = KatzModel.fit(documents(spark, [None, ""]), order=2)
    scored = collect_by_id(model.score(documents(spark, ["", "word"]), waves=1))
    assert [10 ** scored[doc_id].score for doc_id in (0, 1)] == pytest.approx(
        [2 / 3, 1 / 3 * 2 / 3]
    )


@pytest.mark.parametrize(
    "matrix",
    [np.zeros((2, 0)), np.zeros((1, 9)), np.array([[-1.5, 0, 1e300], [1, 2, 3]])],
)
def test_packing_is_lossless(matrix):
    assert np.array_equal(
        partitioned.unpack(partitioned.pack(matrix), np.float64), matrix
    )


def test_partial_sums_are_exact_for_keys_wider_than_64_bits():
    keys = np.random.default_rng(0).integers(4, size=(3, 500)) << 38
    sums = Counter()
    for row in partitioned.partial_sums(keys, np.ones((1, 500)), parts=5):
        unpacked_keys = map(tuple, partitioned.unpack_keys(row["keys"]).T)
        sums.update(
            dict(
                zip(
                    unpacked_keys,
                    partitioned.unpack(row["values"], np.float64)[0],
                    strict=True,
                )
            )
        )
    assert sums == Counter(map(tuple, keys.T))


def test_long_context_backoff_weights_are_computed_once_in_batches(spark):
    texts = generate_zipf_texts(60, 5)
    weight_rows = (
        KatzModel.fit(documents(spark, texts))
        .ngrams.filter("width = 2 AND field = 1")
        .collect()
    )
    sizes = [partitioned.unpack_keys(row["keys"]).shape[1] for row in weight_rows]
    assert sum(sizes) == sum(
        len(history) == 2 for history in ReferenceKatzModel(texts, 3, 1).followers
    )
    assert max(sizes) < 0.6 * sum(sizes)


def test_weights_are_fetched_only_on_backoff(spark, monkeypatch):
    monkeypatch.setattr(CheckpointScope, "release", lambda *args: None)
    texts = generate_zipf_texts(60, 6)
    model = KatzModel.fit(documents(spark, texts))
    with recorded_writes() as writes:
        model.score(documents(spark, [*texts, "unseen"]), waves=1)
    # The unseen word and the end token that follows it each back off twice.
    assert writes[0].rows.agg(F.sum("backoffs")).first()[0] == 4
    assert model.counts.filter("field = 1").isEmpty()


def test_keys_with_hash_collisions_are_counted_separately(monkeypatch):
    monkeypatch.setattr(
        partitioned,
        "_hashes",
        lambda keys, seed: keys[0].astype(np.uint64) % 2 << np.uint64(63),
    )
    keys = np.random.default_rng(1).integers(5, size=(2, 400))
    key_counts = []
    for row in partitioned.partial_sums(keys, None, parts=3):
        unpacked_keys = map(tuple, partitioned.unpack_keys(row["keys"]).T)
        key_counts += zip(
            unpacked_keys, partitioned.unpack(row["values"])[0], strict=True
        )
    assert sorted(key_counts) == sorted(Counter(map(tuple, keys.T)).items())


def test_texts_are_tokenized_once_and_skewed_context_is_split_across_ranges(spark):
    texts = [
        *generate_zipf_texts(40, 7),
        *(" ".join(f"of the n{n * k % 97}" for k in range(30)) for n in range(40)),
        "no id",
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, [*enumerate(texts[:-1]), (None, texts[-1])])
    docs = docs.mapInArrow(count_rows, docs.schema)
    model = KatzModel.fit(docs, task_tokens=300, where=col("doc_id") % 4 != 0)
    scores = {row.doc_id: row.score for row in model.score(docs, waves=1).collect()}
    reference = ReferenceKatzModel(
        [text for doc_id, text in enumerate(texts[:-1]) if doc_id % 4], 3, 1
    )
    assert [scores[doc_id] for doc_id in [*range(80), None]] == pytest.approx(
        list(map(reference.score, texts))
    )
    assert rows_read.value == len(texts)
    assert (
        max(
            partitioned.unpack(row["values"]).sum()
            for row in model.counts.filter("width = 3").collect()
        )
        < 600
    )


@pytest.mark.parametrize("largest", [9, 2**20, 2**30, 2**62])
def test_sorted_counts_and_lookups_are_exact_for_any_key_size(largest):
    keys = np.random.default_rng(2).choice(
        [0, 1, 2, largest - 1, largest], size=(3, 300)
    )
    groups = SortedGroups(keys[:, :100])
    expected = Counter(map(tuple, keys.T[:100]))
    assert list(map(tuple, groups.distinct().T)) == sorted(expected)
    assert lookup_sorted(keys, groups.distinct(), groups.sums(None))[0].tolist() == [
        expected[tuple(key)] for key in keys.T
    ]
