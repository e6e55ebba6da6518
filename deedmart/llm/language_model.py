"""A distributed n-gram language model with Katz backoff.

Counts up to `MAX_DISCOUNTED_COUNT` get Good-Turing discounting. Each context's leftover probability mass is
redistributed to its unseen words in proportion to their lower-order probability, using a backoff weight that
normalizes the context's probabilities to exactly one. Leftover unigram mass is split evenly among out-of-vocabulary
words, whose number is estimated from the rarest observed words, so that gibberish does not score as likely text.

Documents are packed into blocks of about `task_tokens` tokens. Only the highest-order n-grams are counted directly;
lower-order counts are aggregated from them. An n-gram's key is its reversed context followed by its word. Tables are
sorted and range-partitioned by key, so context totals and weights are aggregated locally. Each block looks up the
counts of its distinct n-grams, then fetches lower-order n-grams and weights only for the tokens that back off. Blocks
and tables are bucketed, so shuffles are mostly limited to lookup requests and responses. The vocabulary and counts
are never collected: per range partition, the driver receives only `SAMPLES_PER_PARTITION` n-grams and the partial
sums of the two boundary contexts.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from deedmart.llm import partitioned
from deedmart.llm.columns import text_or_empty
from deedmart.llm.ordered import SortedGroups, range_bounds, lookup_sorted
from deedmart.llm.partitioned import (
    PARTITION_COLUMNS,
    SUMS_SCHEMA,
    TABLE_SCHEMA,
    Record,
    LookupSource,
    changes,
    columns,
    exchange,
    look_up,
    merge_sums,
    downcast_integers,
    pack,
    pack_keys,
    partial_sums,
    segment_sums,
    table_row,
    unpack,
    unpack_keys,
)
from deedmart.llm.words import lengths_to_offsets, rebatch_by_size, split_words
from deedmart.session import create_local_dataframe
from deedmart.storage.scratch import CheckpointScope

UNKNOWN, START, END, FIRST_WORD = range(4)
MAX_DISCOUNTED_COUNT = 5
BYTES_PER_TOKEN = 5
# Sampling only affects partition bounds. Small tables are partitioned too, so all sizes use the same code path.
SAMPLES_PER_PARTITION = 64
MIN_PARTITIONS = 3
# Additive smoothing constant for the unigram baseline model.
BASE_PSEUDOCOUNT = 0.1

SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)
_DOCUMENTS_SCHEMA = (
    "doc_ids array<bigint>, lengths array<bigint>, trains array<boolean>"
)
# One range partition. Its first and last contexts may span partitions, so `edges` holds their partial sums.
_RANGE_SCHEMA = f"{TABLE_SCHEMA}, edges array<struct<context array<bigint>, sums array<double>>>, tally array<bigint>"
# A block's scores before backoff weighting. Per order, `contexts` holds the contexts that need a weight and `owners`
# their document indices. For the tokens that backed off in the latest step, `pending` holds the lower-order n-grams
# and `seen` the unigram counts.
_PENDING_BACKOFF_SCHEMA = """block bigint, doc_id array<bigint>, n_tokens array<bigint>, n_known array<bigint>,
    base_score array<double>, score array<double>, contexts array<binary>, owners array<binary>,
    pending binary, seen binary, tokens bigint, backoffs bigint"""
# Field IDs for n-gram entries (count and context total) and context entries (backoff weight).
_COUNT, _WEIGHT = range(2)
# Field IDs for vocabulary entries (word ID and training count).
_ID, _SEEN = range(2)


@dataclass(frozen=True)
class KatzEstimator:
    """Corpus statistics used to convert stored counts to probabilities.

    `tallies[n - 1][r]` is the number of n-grams seen r times, for r up to `MAX_DISCOUNTED_COUNT` + 1.
    """

    tokens: int
    documents: int
    distinct_tokens: int
    tallies: np.ndarray

    def discounts(self, order: int) -> np.ndarray:
        """Return discount factors indexed by count; the last applies to all counts above `MAX_DISCOUNTED_COUNT`.

        A factor falls back to 1 where noisy counts of counts give an estimate outside (0, 1).
        """
        histogram = self.tallies[order - 1]
        counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
        with np.errstate(divide="ignore", invalid="ignore"):
            correction = (MAX_DISCOUNTED_COUNT + 1) * histogram[-1] / histogram[1]
            factors = (
                (counts + 1) * histogram[2:] / (counts * histogram[1:-1]) - correction
            ) / (1 - correction)
        return np.concatenate(
            [[1], np.where((factors > 0) & (factors < 1), factors, 1), [1]]
        )

    def discounted(self, order: int, counts: np.ndarray) -> np.ndarray:
        return counts * self.discounts(order).take(counts, mode="clip")

    @property
    def unseen_words(self) -> float:
        """The Chao1 estimate of the number of out-of-vocabulary words, with a minimum of one."""
        singletons, doubletons = self.tallies[0][1:3]
        return max(1.0, singletons * (singletons - 1) / (2 * (doubletons + 1)))

    def of_words(self, counts: np.ndarray) -> np.ndarray:
        """Return unigram probabilities for the given word counts, treating zero as out of vocabulary."""
        leftover_mass = (
            self.tallies[0]
            * np.arange(MAX_DISCOUNTED_COUNT + 2)
            * (1 - self.discounts(1))
        ).sum()
        masses = np.where(
            counts > 0,
            self.discounted(1, counts),
            (leftover_mass or 1) / self.unseen_words,
        )
        return masses / (self.tokens + (leftover_mass == 0))

    def totals_of_tallies(self, context_length: int, sums: np.ndarray) -> np.ndarray:
        """Compute context totals from `sums`, which holds each context's summed count and then its count histogram.

        A context with no discounted counts has no leftover mass, so one pseudocount is added to its total.
        """
        num_discounted = sums[1:-1][self.discounts(context_length + 1) < 1].sum(axis=0)
        return (sums[0] + (num_discounted == 0)).astype(np.int64)

    def probabilities(
        self, order: int, counts: np.ndarray, totals: np.ndarray
    ) -> np.ndarray:
        """Compute n-gram probabilities from counts and context totals, returning 1 for n-grams that back off."""
        if order == 1:
            return self.of_words(counts)
        return np.where(
            counts > 0, self.discounted(order, counts) / np.maximum(totals, 1), 1
        )


class _NgramTable(NamedTuple):
    """Stored `_RANGE_SCHEMA` rows, with partition `bounds` and boundary context values (`edges`) keyed by length."""

    rows: DataFrame
    bounds: Mapping[int, np.ndarray]
    edges: Mapping[int, tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class KatzModel:
    """A fitted model stored as tables with `parts` partitions. `encoded` caches the blocks of tokenized DataFrames."""

    order: int
    estimator: KatzEstimator
    vocabulary: DataFrame
    by_length: Mapping[int, _NgramTable]
    backoffs: _NgramTable
    parts: int
    task_tokens: int
    encoded: Mapping[DataFrame, DataFrame]

    @property
    def counts(self) -> DataFrame:
        """The n-gram counts of all orders as a single table."""
        return reduce(
            DataFrame.union, [table.rows for table in self.by_length.values()]
        ).drop("edges", "tally")

    @property
    def weights(self) -> DataFrame:
        """The backoff weights of all contexts as a single table. Boundary contexts have a null partition ID."""
        weights_df, _, boundary_weights = self.backoffs
        boundary_rows = [
            (width, None, pack_keys(keys), pack(values), _WEIGHT)
            for width, (keys, values) in boundary_weights.items()
        ]
        return weights_df.drop("edges", "tally").union(
            create_local_dataframe(weights_df.sparkSession, boundary_rows, TABLE_SCHEMA)
        )

    @property
    def ngrams(self) -> DataFrame:
        """All n-gram counts and backoff weights as a single table."""
        return self.counts.union(self.weights)

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        order: int = 3,
        min_long_count: int = 1,
        task_tokens: int = 1_000_000,
        where: Column | None = None,
    ) -> Self:
        """Fit a model on `docs_df`. Each document is tokenized into ASCII-lowercased words plus an end token.

        All n-grams are stored by default. Raising `min_long_count` prunes rarer n-grams of order three or higher and
        reassigns their mass to backoff. With no training documents, every token is unknown.

        If `where` is given, only matching rows are used for training. The model then caches the tokens of all rows,
        so that it can `score` the same DataFrame without tokenizing it again.
        """
        with CheckpointScope(docs_df.sparkSession) as checkpoints:
            store_bucketed = partial(checkpoints.store, bucket_by=PARTITION_COLUMNS)
            is_training = lit(True) if where is None else coalesce(where, lit(False))
            blocks_df = checkpoints.store(
                _pack_text_blocks(docs_df, is_training, order, task_tokens), ["block"]
            )
            num_tokens, num_docs = (
                blocks_df.agg(F.sum("train_tokens"), F.sum("train_texts"))
                .fillna(0)
                .first()
            )
            num_partitions = max(
                partitioned.num_partitions_for(num_tokens, task_tokens), MIN_PARTITIONS
            )
            vocab_df = checkpoints.keep(
                store_bucketed(_build_vocabulary(blocks_df, order, num_partitions))
            )
            sample_fraction = (
                SAMPLES_PER_PARTITION * num_partitions / max(num_tokens, 1)
            )
            encoded_df = checkpoints.store(
                _encode_blocks(
                    blocks_df, vocab_df, num_partitions, order, sample_fraction
                ),
                ["block"],
            )
            checkpoints.release(blocks_df)
            encoded_cache = (
                {} if where is None else {docs_df: checkpoints.keep(encoded_df)}
            )

            bounds = _bounds(encoded_df, order, num_partitions)
            count_dfs = {
                order: store_bucketed(
                    _count_highest_order_ngrams(encoded_df, bounds[order])
                )
            }
            checkpoints.release(encoded_df)
            for length in range(order - 1, 0, -1):
                count_dfs[length] = store_bucketed(
                    _count_lower_order_ngrams(count_dfs[length + 1], bounds[length])
                )
            summaries = _collect_range_summaries(
                reduce(DataFrame.union, count_dfs.values())
            )
            estimator = _build_estimator(summaries, order, num_tokens, num_docs)

            min_counts = {
                length: min_long_count if length > 2 else 1 for length in count_dfs
            }
            boundary_totals = _merge_boundary_contexts(
                summaries, estimator.totals_of_tallies
            )
            count_tables = {
                length: _NgramTable(df, bounds, boundary_totals)
                for length, df in count_dfs.items()
            }
            weight_dfs = [
                _weights(count_dfs[n], count_tables[n - 1], n, min_counts[n], estimator)
                for n in range(2, order + 1)
            ]
            weights_df = store_bucketed(
                reduce(DataFrame.union, weight_dfs or [count_dfs[1].limit(0)])
            )
            context_bounds = {length - 1: keys[:-1] for length, keys in bounds.items()}
            backoff_table = _NgramTable(
                weights_df,
                context_bounds,
                _merge_boundary_contexts(
                    _collect_range_summaries(weights_df), _compute_backoff_weights
                ),
            )
            for length in (length for length in count_dfs if min_counts[length] > 1):
                pruned_df = store_bucketed(
                    _prune_rare_ngrams(
                        count_tables[length], min_counts[length], estimator
                    )
                )
                count_tables[length] = _NgramTable(pruned_df, bounds, boundary_totals)
            for table in (*count_tables.values(), backoff_table):
                checkpoints.keep(table.rows)
        return cls(
            order,
            estimator,
            vocab_df,
            count_tables,
            backoff_table,
            num_partitions,
            task_tokens,
            encoded_cache,
        )

    def score(self, docs_df: DataFrame, waves: int = 3) -> DataFrame:
        """Return one `SCORES_SCHEMA` row per row of `docs_df`, including duplicates and rows with null IDs.

        `score` is the document's log10 probability, and `base_score` is the same under an add-0.1 unigram model.
        `n_known` counts the tokens seen in training. Null text is treated as empty, so it has only the end token.
        Blocks are scored in `waves` sequential batches, so only one wave's shuffle files are on disk at a time.
        """
        with CheckpointScope(docs_df.sparkSession) as checkpoints:
            if (encoded_df := self.encoded.get(docs_df)) is None:
                blocks_df = checkpoints.store(
                    _pack_text_blocks(
                        docs_df, lit(False), self.order, self.task_tokens
                    ),
                    ["block"],
                )
                encoded_df = checkpoints.store(
                    _encode_blocks(blocks_df, self.vocabulary, self.parts, self.order),
                    ["block"],
                )
                checkpoints.release(blocks_df)
            wave_dfs, stored_dfs = [
                self._begun(encoded_df.filter(col("block") % waves == n))
                for n in range(waves)
            ], [encoded_df]
            for length in range(self.order - 1, 1, -1):
                previous_dfs, stored_dfs = stored_dfs, [
                    checkpoints.store(df, ["block"]) for df in wave_dfs
                ]
                checkpoints.release(*previous_dfs)
                wave_dfs = [
                    self._continued(df, length) for df in _merge_waves(stored_dfs)
                ]
            unweighted_dfs = list(map(checkpoints.store, wave_dfs))
            checkpoints.release(*stored_dfs)
            score_dfs = [
                checkpoints.keep(checkpoints.store(self._weighted(df)))
                for df in unweighted_dfs
            ]
        return reduce(DataFrame.union, score_dfs)

    def _begun(self, encoded_df: DataFrame) -> DataFrame:
        """Score tokens at the highest n-gram order, returning one `_PENDING_BACKOFF_SCHEMA` row per block."""
        order = self.order
        estimator = self.estimator
        table = self.by_length[self.order]
        bounds = table.bounds[order]
        base_total = estimator.tokens + BASE_PSEUDOCOUNT * (
            estimator.distinct_tokens + 1
        )

        def build_requests(block: Record) -> list[SortedGroups]:
            (codes,) = unpack(block["codes"])
            return [
                SortedGroups(
                    _ngram_keys(codes, order, codes != START),
                    bounds,
                    unpack(block["ids"])[0],
                )
            ]

        def score_block(
            block: Record, requests: list[SortedGroups], responses: list[np.ndarray]
        ) -> Iterator[Record]:
            (codes,), (word_counts,), doc_lengths = (
                unpack(block["codes"]),
                unpack(block["seen"]),
                np.add(block["lengths"], 1),
            )
            tokens = codes[codes != START].astype(np.intp)
            doc_offsets = lengths_to_offsets(doc_lengths)[:-1]
            word_counts[END] = estimator.documents
            log_probs, unseen_indices = _score_ngrams(
                estimator, order, requests[0], responses[0]
            )
            scored_block = {
                "block": block["block"],
                "doc_id": block["doc_ids"],
                "n_tokens": doc_lengths,
                "n_known": np.add.reduceat(
                    (word_counts > 0).take(tokens), doc_offsets, dtype=np.int64
                ),
                "base_score": np.add.reduceat(
                    np.log10((word_counts + BASE_PSEUDOCOUNT) / base_total).take(
                        tokens
                    ),
                    doc_offsets,
                ),
                "score": np.add.reduceat(log_probs, doc_offsets),
                "contexts": [],
                "owners": [],
                "tokens": len(tokens),
                "backoffs": 0,
            }
            doc_indices = doc_offsets.searchsorted(unseen_indices, "right") - 1
            yield (
                _build_backoff_row(
                    scored_block,
                    requests[0].keys_at(unseen_indices),
                    doc_indices,
                    word_counts[tokens[unseen_indices]],
                )
                if order > 1
                else scored_block
            )

        return exchange(
            encoded_df,
            ["ids", "codes"],
            build_requests,
            _count_lookup_source(table, estimator),
            score_block,
            _PENDING_BACKOFF_SCHEMA,
        )

    def _continued(self, unweighted_df: DataFrame, length: int) -> DataFrame:
        """Score the pending n-grams of order `length`, returning updated `_PENDING_BACKOFF_SCHEMA` rows."""
        estimator = self.estimator
        table = self.by_length[length]
        bounds = table.bounds[length]

        def build_requests(block: Record) -> list[SortedGroups]:
            return [SortedGroups(unpack(block["pending"]), bounds)]

        def score_block(
            block: Record, requests: list[SortedGroups], responses: list[np.ndarray]
        ) -> Iterator[Record]:
            (doc_indices,), (word_counts,) = unpack(block["owners"][-1]), unpack(
                block["seen"]
            )
            log_probs, unseen_indices = _score_ngrams(
                estimator, length, requests[0], responses[0]
            )
            scored_block = block | {
                "score": block["score"]
                + np.bincount(doc_indices, log_probs, len(block["score"]))
            }
            yield _build_backoff_row(
                scored_block,
                requests[0].keys_at(unseen_indices),
                doc_indices[unseen_indices],
                word_counts[unseen_indices],
            )

        return exchange(
            unweighted_df,
            ["pending"],
            build_requests,
            _count_lookup_source(table, estimator),
            score_block,
            _PENDING_BACKOFF_SCHEMA,
        )

    def _weighted(self, unweighted_df: DataFrame) -> DataFrame:
        """Apply backoff weights and unigram probabilities, returning `SCORES_SCHEMA` rows.

        Expects `_PENDING_BACKOFF_SCHEMA` rows with only unigrams pending. Unseen contexts have a weight of 1.
        """
        column_names, estimator, (weights_df, bounds, boundary_weights) = (
            partitioned.arrow_schema(SCORES_SCHEMA).names,
            self.estimator,
            self.backoffs,
        )

        def build_requests(block: Record) -> list[SortedGroups]:
            return [
                SortedGroups(contexts, bounds[len(contexts)])
                for contexts in map(unpack, block["contexts"])
            ]

        def lookup_weights(
            lookup_keys: np.ndarray, stored_rows: list[Record]
        ) -> np.ndarray:
            tables = [
                (unpack_keys(row["keys"]), unpack(row["values"])) for row in stored_rows
            ]
            tables += [boundary_weights[len(lookup_keys)]] if boundary_weights else []
            return sum(
                (lookup_sorted(lookup_keys, *table) for table in tables),
                np.zeros((1, lookup_keys.shape[1])),
            )

        def apply_weights(
            block: Record, requests: list[SortedGroups], responses: list[np.ndarray]
        ) -> Iterator[Record]:
            scores = np.array(block["score"])
            doc_indices_by_step = [unpack(packed)[0] for packed in block["owners"]]
            for doc_indices, groups, (weights,) in zip(
                doc_indices_by_step, requests, responses, strict=True
            ):
                scores += np.bincount(
                    doc_indices,
                    np.log10(np.where(weights > 0, weights, 1))[groups.numbers()],
                    len(scores),
                )
            if doc_indices_by_step:
                scores += np.bincount(
                    doc_indices_by_step[-1],
                    np.log10(estimator.of_words(unpack(block["seen"])[0])),
                    len(scores),
                )
            for row in zip(
                *map((block | {"score": scores.tolist()}).get, column_names),
                strict=True,
            ):
                yield dict(zip(column_names, row, strict=True))

        return exchange(
            unweighted_df,
            ["contexts"],
            build_requests,
            LookupSource(weights_df, 1, lookup_weights),
            apply_weights,
            SCORES_SCHEMA,
        )


def _score_ngrams(
    estimator: KatzEstimator,
    length: int,
    ngrams: SortedGroups,
    counts_and_totals: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's log10 probability (0 if it backs off) and the indices of the unseen n-grams."""
    group_ids = ngrams.numbers()
    log_probs = np.log10(estimator.probabilities(length, *counts_and_totals))
    return log_probs.take(group_ids), np.flatnonzero(
        (counts_and_totals[0] == 0).take(group_ids)
    )


def _build_backoff_row(
    block: Record, ngrams: np.ndarray, doc_indices: np.ndarray, word_counts: np.ndarray
) -> Record:
    """Build a `_PENDING_BACKOFF_SCHEMA` row for n-grams that still need a backoff weight and a suffix probability."""
    return block | {
        "contexts": [*block["contexts"], pack(ngrams[:-1])],
        "owners": [*block["owners"], pack(doc_indices[None])],
        "pending": pack(_ngram_suffixes(ngrams)),
        "seen": pack(word_counts[None]),
        "backoffs": block["backoffs"] + len(doc_indices),
    }


def _merge_waves(waves: list[DataFrame]) -> list[DataFrame]:
    """Union `_PENDING_BACKOFF_SCHEMA` waves, keeping backoffs per merged wave within an input wave's token count."""
    num_backoffs, num_tokens = (
        reduce(DataFrame.union, waves).agg(F.sum("backoffs"), F.sum("tokens")).first()
    )
    num_waves = min(
        len(waves),
        partitioned.num_partitions_for(
            len(waves) * (num_backoffs or 0), num_tokens or 1
        ),
    )
    if num_waves == len(waves):
        return waves
    # Spark plans a union as bucketed but then scans it without bucketing. A computed key stops it relying on buckets.
    unbucketed_dfs = [df.withColumn("block", F.abs("block")) for df in waves]
    return [
        reduce(DataFrame.union, unbucketed_dfs[offset::num_waves])
        for offset in range(num_waves)
    ]


def _pack_text_blocks(
    docs_df: DataFrame, is_training: Column, order: int, task_tokens: int
) -> DataFrame:
    """Pack whole documents into blocks, with distinct word hashes in `words` and dictionary-encoded text in `codes`.

    Each document consists of `order` - 1 start tokens, its words and an end token. Word codes start at `FIRST_WORD`.
    """
    ddl = f"{_DOCUMENTS_SCHEMA}, train_tokens bigint, train_texts bigint, words binary, codes binary"
    schema = partitioned.arrow_schema(ddl)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, BYTES_PER_TOKEN * task_tokens):
            words = split_words(batch["text"])
            train_mask = batch["trains"].to_numpy(zero_copy_only=False)
            markers = np.tile([START] * (order - 1) + [END], len(batch))
            lengths = np.diff(words.offsets)
            marker_positions = np.column_stack(
                [words.offsets[:-1]] * (order - 1) + [words.offsets[1:]]
            ).ravel()
            block = {
                "doc_ids": batch["doc_id"].to_pylist(),
                "lengths": lengths,
                "trains": train_mask,
                "train_tokens": (lengths[train_mask] + 1).sum(),
                "train_texts": train_mask.sum(),
                "words": pack((words.vocabulary[None] >> np.uint64(1)).view(np.int64)),
                "codes": pack(
                    np.insert(words.codes + FIRST_WORD, marker_positions, markers)[None]
                ),
            }
            yield pa.RecordBatch.from_pylist([block], schema)

    texts_df = docs_df.select(
        col("doc_id").cast("bigint"), text_or_empty(), is_training.alias("trains")
    )
    return texts_df.mapInArrow(tokenize_batches, ddl).withColumn(
        "block", monotonically_increasing_id()
    )


def _training_mask(block: Record, codes: np.ndarray, order: int) -> np.ndarray:
    """Return a mask of the block's codes that belong to training documents, excluding start tokens."""
    return np.repeat(block["trains"], np.add(block["lengths"], order)) & (
        codes != START
    )


def _ngram_keys(codes: np.ndarray, length: int, end_mask: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams ending at the positions selected by `end_mask`."""
    context_length = length - 1
    return np.array(
        [
            codes[context_length - lag : len(codes) - lag][end_mask[context_length:]]
            for lag in (*range(1, length), 0)
        ]
    )


def _ngram_suffixes(ngrams: np.ndarray) -> np.ndarray:
    """Return the keys obtained by dropping each n-gram's first token."""
    return np.vstack([ngrams[:-2], ngrams[-1:]])


def _build_vocabulary(
    blocks_df: DataFrame, order: int, num_partitions: int
) -> DataFrame:
    """Build a table mapping word hashes to IDs and counts.

    IDs are assigned round-robin across partitions, most frequent words first, to keep n-gram keys compact.
    """

    def count_words(block: Record) -> Iterator[Record]:
        (codes,) = unpack(block["codes"])
        counts = np.bincount(codes[_training_mask(block, codes, order)])[
            None, FIRST_WORD:
        ]
        nonzero_indices = np.flatnonzero(counts)
        return partial_sums(
            columns(unpack(block["words"]), nonzero_indices),
            columns(counts, nonzero_indices),
            num_partitions,
        )

    def assign_ids(
        partition_id: int, word_hashes: np.ndarray, counts: np.ndarray
    ) -> Iterator[Record]:
        ids = np.empty(word_hashes.shape[1], np.int64)
        ids[np.lexsort([word_hashes[0], -counts[0]])] = (
            FIRST_WORD + partition_id + num_partitions * np.arange(len(ids))
        )
        yield table_row(_ID, word_hashes, downcast_integers(ids))
        yield table_row(_SEEN, word_hashes, counts[0])

    return merge_sums(_flat_map(blocks_df, count_words, SUMS_SCHEMA), assign_ids)


def _encode_blocks(
    blocks_df: DataFrame,
    vocab_df: DataFrame,
    num_partitions: int,
    order: int,
    sample_fraction: float = 0,
) -> DataFrame:
    """Re-encode each block's `codes` as indices into its sorted vocabulary `ids`, with training counts in `seen`.

    The `sample` column holds a random `sample_fraction` of the training n-grams.
    """

    def encode_block(block: Record, vocab_entries: np.ndarray) -> Iterator[Record]:
        ids, inverse_indices = np.unique(
            np.append(np.arange(FIRST_WORD), vocab_entries[_ID]), return_inverse=True
        )
        codes = downcast_integers(inverse_indices).take(unpack(block["codes"])[0])
        word_counts = np.zeros(len(ids), np.int64)
        ids, word_counts[inverse_indices[FIRST_WORD:]] = (
            downcast_integers(ids),
            vocab_entries[_SEEN],
        )
        train_indices = np.flatnonzero(_training_mask(block, codes, order))
        sample_mask = np.zeros(len(codes), bool)
        sample_size = math.ceil(min(sample_fraction, 1) * len(train_indices))
        sample_mask[
            np.random.default_rng(block["block"]).choice(
                train_indices, sample_size, replace=False
            )
        ] = True
        sample = pack(ids[_ngram_keys(codes, order, sample_mask)])
        yield block | {
            "ids": pack(ids[None]),
            "seen": pack(word_counts[None]),
            "codes": pack(codes[None]),
            "sample": sample,
        }

    ddl = f"block bigint, {_DOCUMENTS_SCHEMA}, ids binary, seen binary, codes binary, sample binary"
    return look_up(
        blocks_df, "words", vocab_df, num_partitions, [_ID, _SEEN], encode_block, ddl
    )


def _bounds(
    encoded_df: DataFrame, order: int, num_partitions: int
) -> dict[int, np.ndarray]:
    """Compute range partition bounds for each n-gram order, roughly balancing tokens across partitions."""
    samples = [unpack(row.sample) for row in encoded_df.select("sample").collect()]
    sample = np.hstack([np.zeros((order, 0), np.int32), *samples])
    bounds = {}
    for length in range(order, 0, -1):
        bounds[length], sample = range_bounds(sample, num_partitions), _ngram_suffixes(
            sample
        )
    return bounds


def _flat_map(
    df: DataFrame, func: Callable[[Record], Iterator[Record]], ddl: str
) -> DataFrame:
    schema = partitioned.arrow_schema(ddl)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in partitioned.records(batches):
            yield pa.RecordBatch.from_pylist(list(func(row)), schema)

    return df.mapInArrow(map_batches, ddl)


def _count_highest_order_ngrams(encoded_df: DataFrame, bounds: np.ndarray) -> DataFrame:
    """Count the highest-order n-grams in the training documents, range-partitioned by `bounds`."""

    def count_ngrams(block: Record) -> Iterator[Record]:
        (codes,), order = unpack(block["codes"]), len(bounds)
        ngrams = _ngram_keys(codes, order, _training_mask(block, codes, order))
        return SortedGroups(ngrams, bounds, unpack(block["ids"])[0]).partial_sums()

    return _ranges(
        _flat_map(
            encoded_df.select("lengths", "trains", "ids", "codes"),
            count_ngrams,
            SUMS_SCHEMA,
        )
    )


def _count_lower_order_ngrams(
    higher_order_df: DataFrame, bounds: np.ndarray
) -> DataFrame:
    """Aggregate the counts in `higher_order_df` by n-gram suffix, range-partitioned by `bounds`."""

    def count_suffixes(row: Record) -> Iterator[Record]:
        return SortedGroups(
            _ngram_suffixes(unpack_keys(row["keys"])), bounds
        ).partial_sums(unpack(row["values"]))

    return _ranges(
        _flat_map(higher_order_df.select("keys", "values"), count_suffixes, SUMS_SCHEMA)
    )


def _ranges(partial_counts_df: DataFrame) -> DataFrame:
    """Merge partial counts into `_RANGE_SCHEMA` rows.

    Each boundary context's sums are its total followed by its count histogram.
    """

    def build_histogram(counts: np.ndarray) -> np.ndarray:
        return np.bincount(
            np.minimum(counts, MAX_DISCOUNTED_COUNT + 2),
            minlength=MAX_DISCOUNTED_COUNT + 3,
        )

    def build_range_row(
        _: int, ngrams: np.ndarray, sums: np.ndarray
    ) -> Iterator[Record]:
        offsets = np.append(np.flatnonzero(changes(ngrams[:-1])), ngrams.shape[1])
        boundary_counts = {
            offsets[n]: sums[0, offsets[n] : offsets[n + 1]]
            for n in (0, len(offsets) - 2)
        }
        boundary_sums = [
            (
                ngrams[:-1, idx].tolist(),
                [float(counts.sum()), *build_histogram(counts).tolist()],
            )
            for idx, counts in boundary_counts.items()
        ]
        yield {
            "field": _COUNT,
            "keys": pack_keys(ngrams),
            "values": pack(sums),
            "edges": boundary_sums,
            "tally": build_histogram(sums[0]),
        }

    return merge_sums(partial_counts_df, build_range_row, _RANGE_SCHEMA, SortedGroups)


def _collect_range_summaries(ranges_df: DataFrame) -> list[Row]:
    return sorted(ranges_df.select("width", "part", "edges", "tally").collect())


def _build_estimator(
    summaries: list[Row], order: int, num_tokens: int, num_docs: int
) -> KatzEstimator:
    histograms = np.zeros((order, MAX_DISCOUNTED_COUNT + 3))
    for row in summaries:
        histograms[row.width - 1] += row.tally
    return KatzEstimator(
        num_tokens, num_docs, int(histograms[0].sum()), histograms[:, :-1]
    )


def _merge_boundary_contexts(
    summaries: list[Row], compute_values: Callable[[int, np.ndarray], np.ndarray]
) -> dict[int, tuple]:
    """Merge the partial sums of contexts at partition boundaries.

    Return a mapping from context length to the sorted contexts and their `compute_values(length, sums)` results.
    """
    sums_by_length = defaultdict(lambda: defaultdict(float))
    tables = {}
    for context, sums in (boundary for row in summaries for boundary in row.edges):
        sums_by_length[len(context)][tuple(context)] += np.array(sums)
    for length, sums_by_context in sums_by_length.items():
        contexts = sorted(sums_by_context)
        sums = np.array([sums_by_context[context] for context in contexts]).T
        tables[length] = (
            downcast_integers(np.array(contexts, np.int64).T),
            compute_values(length, sums)[None],
        )
    return tables


def _count_lookup_source(table: _NgramTable, estimator: KatzEstimator) -> LookupSource:
    """Build a lookup source for n-gram counts and their context totals."""
    counts_df, _, boundary_totals = table

    def lookup_counts(lookup_keys: np.ndarray, stored_rows: list[Record]) -> np.ndarray:
        if not stored_rows:
            return np.zeros((2, lookup_keys.shape[1]), np.int32)
        ngrams = unpack_keys(stored_rows[0]["keys"])
        values = unpack(stored_rows[0]["values"])
        return lookup_sorted(
            lookup_keys,
            ngrams,
            (
                values
                if len(values) > 1
                else _with_context_totals(ngrams, values[0], boundary_totals, estimator)
            ),
        )

    return LookupSource(counts_df, 2, lookup_counts)


def _with_context_totals(
    ngrams: np.ndarray,
    counts: np.ndarray,
    boundary_totals: Mapping[int, tuple],
    estimator: KatzEstimator,
) -> np.ndarray:
    """Return a two-row array of n-gram counts and context totals for a complete range partition."""
    offsets = np.flatnonzero(changes(ngrams[:-1]))
    is_discounted = (estimator.discounts(len(ngrams)) < 1).take(counts, mode="clip")
    totals = segment_sums(counts, offsets) + (segment_sums(is_discounted, offsets) == 0)
    totals[[0, -1]] = lookup_sorted(
        ngrams[:-1, [0, -1]], *boundary_totals[len(ngrams) - 1]
    )[0]
    return np.vstack(
        [counts, downcast_integers(totals).repeat(np.diff(offsets, append=len(counts)))]
    )


def _prune_rare_ngrams(
    table: _NgramTable, min_count: int, estimator: KatzEstimator
) -> DataFrame:
    """Drop n-grams with counts below `min_count`, storing context totals since they can no longer be recomputed."""
    counts_df, _, boundary_totals = table

    def prune_partition(row: Record) -> Iterator[Record]:
        ngrams, (counts,) = unpack_keys(row["keys"]), unpack(row["values"])
        frequent_indices = np.flatnonzero(counts >= min_count)
        values = _with_context_totals(ngrams, counts, boundary_totals, estimator)
        yield row | {
            "keys": pack_keys(columns(ngrams, frequent_indices)),
            "values": pack(columns(values, frequent_indices)),
        }

    return _flat_map(counts_df, prune_partition, _RANGE_SCHEMA)


def _compute_backoff_weights(_: int, sums: np.ndarray) -> np.ndarray:
    """Compute backoff weights from per-context sums of counts, discounted counts and lower-order probabilities."""
    totals, discounted_totals, lower_order_mass = sums
    totals = totals + (discounted_totals >= totals)
    return (totals - discounted_totals) / totals / (1 - lower_order_mass)


def _weights(
    counts_df: DataFrame,
    lower_order_table: _NgramTable,
    length: int,
    min_count: int,
    estimator: KatzEstimator,
) -> DataFrame:
    """Compute backoff weights for the contexts in `counts_df`, returning `_RANGE_SCHEMA` rows.

    A suffix occurs at least as often as its n-gram, so it can be looked up in `lower_order_table` without backoff.
    """
    bounds = lower_order_table.bounds[length - 1]

    def build_requests(row: Record) -> list[SortedGroups]:
        return [SortedGroups(_ngram_suffixes(unpack_keys(row["keys"])), bounds)]

    def build_weight_row(
        row: Record, requests: list[SortedGroups], responses: list[np.ndarray]
    ) -> Iterator[Record]:
        contexts, (counts,) = unpack_keys(row["keys"])[:-1], unpack(row["values"])
        discounted_counts = estimator.discounted(length, counts)
        is_context_start = changes(contexts)
        lower_order_probs = estimator.probabilities(length - 1, *responses[0]).take(
            requests[0].numbers()
        )
        discounted_counts[counts < min_count] = lower_order_probs[
            counts < min_count
        ] = 0
        contexts, context_ids = columns(
            contexts, np.flatnonzero(is_context_start)
        ), np.cumsum(is_context_start)
        sums = np.array(
            [
                np.bincount(context_ids, values)[1:]
                for values in (counts, discounted_counts, lower_order_probs)
            ]
        )
        yield {
            "width": length - 1,
            "part": row["block"],
            "field": _WEIGHT,
            "keys": pack_keys(contexts[:, 1:-1]),
            "values": pack(_compute_backoff_weights(length - 1, sums[:, 1:-1])[None]),
            "edges": [
                (contexts[:, idx].tolist(), sums[:, idx].tolist())
                for idx in {0, sums.shape[1] - 1}
            ],
        }

    blocks_df = counts_df.selectExpr("part AS block", "keys", "values")
    return exchange(
        blocks_df,
        ["keys"],
        build_requests,
        _count_lookup_source(lower_order_table, estimator),
        build_weight_row,
        _RANGE_SCHEMA,
    )
