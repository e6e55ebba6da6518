"""Toxicity scoring with a weighted lexicon.

Each text is normalized to undo homoglyphs and leetspeak, then scanned for all entries in one Aho-Corasick pass.
Matches inside an exception phrase are ignored. The remaining weights are summed, divided by the square root of the
text's length, and treated as a Poisson rate: the score is the probability of at least one toxic event.

`learn_lexicon` learns entries and weights from labelled documents in any language.
"""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from statistics import fmean
from typing import Self

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    expr,
    substring,
    xxhash64,
)

from deedmart.llm.columns import text_or_empty
from deedmart.llm.documents import deduplicate_by_id
from deedmart.llm.memory import releasing_memory
from deedmart.llm.words import rebatch_by_size
from deedmart.storage.scratch import CheckpointScope

THRESHOLD = 0.3
# Length normalization only applies to texts with more words than this.
PLAIN_WORDS = 100

# Maps each Latin letter to the digits, symbols, and Cyrillic and Greek letters that resemble it. Since 1 can stand
# for either i or l, both normalize to i.
HOMOGLYPHS = {
    "a": "4@аАαΑ",
    "b": "8вВΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "3€еЕεΕ",
    "g": "9",
    "h": "нНһΗ",
    "i": "1lıіІӏιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "s": "5$ѕЅ",
    "t": "7тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
}

# Default English abusive terms by weight, and an allowlist of harmless phrases that contain some of them.
ABUSIVE_TERMS = {
    1.5: "asshole bastard bitch dumbass idiot idiots imbecile moron morons scumbag".split()
    + ["kill yourself"],
    0.8: "cretin jerk loser losers scum stupid".split() + ["go to hell", "shut up"],
    0.3: "clown disgusting dumb filthy pathetic trash ugly worthless".split(),
}
ALLOWED_PHRASES = (
    "bastard sword",
    "circus clown",
    "clown fish",
    "idiot proof",
    "jerk chicken",
    "knee jerk",
    "pond scum",
    "soap scum",
    "trash bag",
    "trash can",
    "winners and losers",
)

STEM_LENGTHS = (3, 4, 5, 6, 7)
# A word or stem is a candidate if its toxic document count exceeds twice its clean count by at least this margin.
MIN_LEAD = 3
EM_ITERATIONS = 300
# Subtracted from a new entry's expected toxic count, so entries with less support get zero weight.
MIN_SUPPORT = 1.5
# Strength of the prior weight, as a pseudo-count of occurrences of its entry.
PRIOR_EXPOSURE = 2.0
# Entries that share a prefix of this length form a word family, such as the inflections of one insult.
FAMILY_PREFIX_LENGTH = 5

# Words do not repeat a letter three times in a row, so treat such runs of symbols as punctuation.
_SYMBOL_RUN = re.compile(r"[$@€]{3,}")
_HOMOGLYPH_TO_LETTER = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}


class _NormalizationTable(dict):
    """A `str.translate` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = _HOMOGLYPH_TO_LETTER.get(chr(code_point), chr(code_point))
        category = unicodedata.category(character)
        if category[0] in "LMN":
            self[code_point] = "".join(
                _HOMOGLYPH_TO_LETTER.get(lower, lower) for lower in character.lower()
            )
        else:
            self[code_point] = "" if category == "Cf" else " "
        return self[code_point]


_NORMALIZATION_TABLE = _NormalizationTable()


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, replacing homoglyphs and removing invisible characters."""
    return (
        _SYMBOL_RUN.sub(" ", unicodedata.normalize("NFKC", text))
        .translate(_NORMALIZATION_TABLE)
        .split()
    )


def _entry_to_pattern(entry: str) -> str:
    """Convert an entry to a search pattern over space-separated words. A trailing `*` makes it a prefix match."""
    return f" {' '.join(normalize_words(entry))}{'' if entry.endswith('*') else ' '}"


@dataclass(frozen=True)
class Lexicon:
    """Normalized patterns with their weights, and normalized exception phrases. Build one with `of`."""

    weights: Mapping[str, float]
    exceptions: frozenset[str]

    @classmethod
    def of(cls, weights: Mapping[str, float], exceptions: Iterable[str] = ()) -> Self:
        """Build a lexicon from words, phrases or stems such as `idiot*`. A weight of 0.36 alone flags a short text."""
        patterns = {
            _entry_to_pattern(entry): weight
            for entry, weight in weights.items()
            if normalize_words(entry)
        }
        return cls(patterns, frozenset(map(_entry_to_pattern, exceptions)))


ENGLISH_LEXICON = Lexicon.of(
    {entry: weight for weight, entries in ABUSIVE_TERMS.items() for entry in entries},
    ALLOWED_PHRASES,
)


class LexiconMatcher:
    """An Aho-Corasick matcher for a lexicon. Entries are indexed in lexicon order."""

    def __init__(self, lexicon: Lexicon):
        self._weights = list(lexicon.weights.values())
        self._automaton = ahocorasick.Automaton()
        for index, pattern in enumerate(lexicon.weights):
            self._automaton.add_word(pattern, (index, len(pattern)))
        for pattern in lexicon.exceptions:
            self._automaton.add_word(pattern, (None, len(pattern)))
        self._automaton.make_automaton()

    def exposures(self, text: str) -> dict[int, float]:
        """Return length-normalized match counts by entry index, ignoring matches inside exception phrases."""
        words = normalize_words(text)
        matches = (
            list(self._automaton.iter(f" {' '.join(words)} ")) if self._weights else []
        )
        # Sort by descending end position so that each exception precedes the matches it contains.
        matches.sort(key=lambda match: (match[0], match[1][0] is None), reverse=True)
        counts, exception_start = Counter(), math.inf
        for end, (index, length) in matches:
            if index is None:
                exception_start = min(exception_start, end - length)
            elif end - length < exception_start:
                counts[index] += 1
        length_norm = math.sqrt(max(1.0, len(words) / PLAIN_WORDS))
        return {index: count / length_norm for index, count in counts.items()}

    def score(self, text: str) -> float:
        rate = sum(
            self._weights[index] * exposure
            for index, exposure in self.exposures(text).items()
        )
        return 1.0 - math.exp(-rate)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon = ENGLISH_LEXICON, output_col: str = "score"
) -> DataFrame:
    """Add or replace `output_col` with a toxicity score from 0 to 1, based only on the document's full text.

    Null, empty and unmatched texts score 0. There is no shuffle: duplicate rows are preserved, and empty input gives
    empty output.
    """

    @arrow_udf("double")
    @releasing_memory
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = LexiconMatcher(lexicon)
        for texts in batches:
            yield pa.array(
                [matcher.score(text.as_py()) for text in texts], pa.float64()
            )

    return docs.withColumn(output_col, score_batches(text_or_empty()))


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base_lexicon: Lexicon = ENGLISH_LEXICON,
    max_examples: int = 100_000,
    max_entries: int = 20_000,
) -> Lexicon:
    """Extend and reweight `base_lexicon` using the documents marked 0 or 1 in `labels` (`doc_id`, `toxic`).

    Samples up to `max_examples` labelled documents by id hash. Considers up to `max_entries` words and stems, then
    up to as many rarer variants of those learned. A document with multiple labels is toxic if any label is 1.
    Without labelled documents, the weights are unchanged.
    """
    labels_by_doc = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy(
        "doc_id"
    )
    sampled_labels = (
        labels_by_doc.agg((F.max("toxic") == 1).alias("toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled_docs = deduplicate_by_id(docs.select("doc_id", "text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    with CheckpointScope(docs.sparkSession) as checkpoints:
        examples = checkpoints.store(
            labelled_docs.select("doc_id", text_or_empty(), "toxic")
        )
        pattern_counts = checkpoints.store(_count_toxic_patterns(examples))

        def fit_lexicon(priors: dict[str, float]) -> Lexicon:
            return _fit_weights(
                examples,
                Lexicon(priors | dict(base_lexicon.weights), base_lexicon.exceptions),
                checkpoints,
            )

        learned_lexicon = fit_lexicon(
            dict.fromkeys(_select_candidate_patterns(pattern_counts, max_entries), 0.0)
        )
        variant_priors = _expand_word_families(
            pattern_counts, learned_lexicon, max_entries
        )
        if variant_priors.keys() <= base_lexicon.weights.keys():
            return learned_lexicon
        return fit_lexicon(dict.fromkeys(learned_lexicon.weights, 0.0) | variant_priors)


def _count_toxic_patterns(examples: DataFrame) -> DataFrame:
    """Return (`pattern`, `in_toxic`, `in_clean`) for words and stems found in more toxic than clean documents."""

    @releasing_memory
    def count_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, 8 << 20):
            counts_by_label = {False: Counter(), True: Counter()}
            for text, is_toxic in zip(
                batch["text"], batch["toxic"].to_pylist(), strict=True
            ):
                words = {f" {word} " for word in set(normalize_words(text.as_py()))}
                counts_by_label[is_toxic].update(
                    words.union(
                        *(
                            {word[: length + 1] for word in words}
                            for length in STEM_LENGTHS
                        )
                    )
                )
            for is_toxic, counts in counts_by_label.items():
                columns = [
                    pa.array(list(counts), pa.string()),
                    pa.array(list(counts.values()), pa.int64()),
                ]
                yield pa.record_batch(
                    [*columns, pa.repeat(is_toxic, len(counts))],
                    ["pattern", "documents", "toxic"],
                )

    return (
        examples.mapInArrow(
            count_patterns, "pattern string, documents bigint, toxic boolean"
        )
        .groupBy("pattern")
        .agg(
            expr("sum(if(toxic, documents, 0)) AS in_toxic"),
            expr("sum(if(toxic, 0, documents)) AS in_clean"),
        )
        .filter("in_toxic > in_clean")
    )


def _select_candidate_patterns(
    pattern_counts: DataFrame, max_entries: int
) -> list[str]:
    """Return the patterns whose toxic margin is at least `MIN_LEAD`, largest margin first."""
    margin = expr("in_toxic - 2 * in_clean")
    candidates = (
        pattern_counts.filter(margin >= MIN_LEAD)
        .orderBy(margin.desc(), "pattern")
        .limit(max_entries)
        .collect()
    )
    # A stem that occurs in the same documents as a longer pattern could only add false positives.
    redundant_stems = {
        (pattern[:-1][: length + 1], *doc_counts)
        for pattern, *doc_counts in candidates
        for length in STEM_LENGTHS
    }
    return [row.pattern for row in candidates if tuple(row) not in redundant_stems]


def _expand_word_families(
    pattern_counts: DataFrame, lexicon: Lexicon, max_entries: int
) -> dict[str, float]:
    """Map counted words to their family's mean weight in the lexicon, giving rare variants an informed prior."""
    weights_by_prefix = defaultdict(list)
    for pattern, weight in lexicon.weights.items():
        weights_by_prefix[pattern[: FAMILY_PREFIX_LENGTH + 1]].append(weight)
    mean_weights = {
        prefix: fmean(weights)
        for prefix, weights in weights_by_prefix.items()
        if len(weights) > 1
    }
    family_prefix = substring("pattern", 1, FAMILY_PREFIX_LENGTH + 1)
    words = pattern_counts.filter(col("pattern").endswith(" ")).withColumn(
        "family", family_prefix
    )
    variants = words.filter(col("family").isin(list(mean_weights))).orderBy(
        desc("in_toxic"), "pattern"
    )
    return {
        row.pattern: mean_weights[row.family]
        for row in variants.limit(max_entries).collect()
    }


def _fit_weights(
    examples: DataFrame, candidates: Lexicon, checkpoints: CheckpointScope
) -> Lexicon:
    """Fit the candidate weights to the labels by expectation maximization.

    Each iteration splits the responsibility for a toxic document among its entries by weight. Words that only
    co-occur with toxic terms are explained away and dropped. Clean documents contribute only to the exposure totals.
    """

    @releasing_memory
    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = LexiconMatcher(candidates)
        for batch in batches:
            doc_exposures = [matcher.exposures(text.as_py()) for text in batch["text"]]
            yield batch.drop_columns("text").append_column(
                "found", pa.array(doc_exposures, pa.map_(pa.int32(), pa.float64()))
            )

    matched_df = examples.mapInArrow(
        match_batches, "doc_id bigint, toxic boolean, found map<int, double>"
    )
    exposures_df = checkpoints.store(
        matched_df.select(
            "doc_id", "toxic", explode("found").alias("entry", "exposure")
        )
    )
    totals = (
        exposures_df.groupBy("entry")
        .agg(F.sum(col("exposure").cast("decimal(24, 9)")).cast("double"))
        .toArrow()
    )
    toxic_matches = (
        exposures_df.filter("toxic")
        .drop("toxic")
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("entry", "ascending")])
    )

    priors = np.array(list(candidates.weights.values()), np.float64)
    total_exposures = (
        np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(priors))
        + PRIOR_EXPOSURE
    )
    doc_indices = np.unique(toxic_matches["doc_id"].to_numpy(), return_inverse=True)[1]
    entry_indices = toxic_matches["entry"].to_numpy()
    exposures = toxic_matches["exposure"].to_numpy()
    weights = np.ones(len(priors))
    for _ in range(EM_ITERATIONS):
        rates = weights[entry_indices] * exposures
        probabilities = -np.expm1(-np.bincount(doc_indices, rates) - 1e-3)
        expected_counts = np.bincount(
            entry_indices, rates / probabilities[doc_indices], len(priors)
        )
        weights = (
            np.maximum(expected_counts - MIN_SUPPORT * (priors == 0), 0)
            + priors * PRIOR_EXPOSURE
        ) / total_exposures
    pattern_weights = zip(candidates.weights, weights.tolist(), strict=True)
    return Lexicon(
        {pattern: weight for pattern, weight in pattern_weights if weight > 0},
        candidates.exceptions,
    )
