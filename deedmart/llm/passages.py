"""Find and remove exact and near-duplicate passages across documents.

Seeds are word k-mers, short enough to fit between edits. Each is joined to its first occurrence in the corpus,
so a passage in a million documents produces a million matches rather than all pairs. The matches between a document
and each source are chained, and the chains are then aligned at word level.

This can miss a passage whose seeds first occur in several different documents. A second pass therefore chains the
remaining, mostly shared spans against each other, so that shorter fragments cannot claim their seeds. A final
exact-match pass over spans whose seeds are all shared ensures that no duplicate run of `min_words` words remains.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    expr,
    greatest,
    inline,
    isnull,
    make_valid_utf8,
    min_by,
    octet_length,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from deedmart.llm.chaining import (
    MAX_DROP,
    Alignment,
    ExcerptTooShort,
    Match,
    align_chain,
    chain_matches,
)
from deedmart.llm.columns import text_or_empty
from deedmart.llm.documents import (
    broadcast_if_small,
    deduplicate_by_id,
    temp_column_name,
)
from deedmart.llm.partitioned import Record, arrow_schema
from deedmart.llm.seeds import (
    anchors_by_document,
    match_seeds,
    packed_seeds,
    seed_layout,
)
from deedmart.llm.words import (
    combine_hashes,
    ngram_hashes,
    lengths_to_offsets,
    rebatch_by_size,
    split_words,
)
from deedmart.operators.sizing import fits_broadcast
from deedmart.session import get_shuffle_partitions
from deedmart.storage.scratch import CheckpointScope

PASSAGES_SCHEMA = "doc_id bigint, start int, stop int, source_id bigint, source_start int, source_stop int, edits int"
_SEEDS_SCHEMA = "seed bigint, doc_id bigint, at int, is_first boolean"
_MATCHES_SCHEMA = "matches array<struct<at int, source_at int, length int>>"
_CHAINS_SCHEMA = f"""doc_id bigint, stretches array<struct<start int, stop int>>,
    loose_stretches array<struct<start int, stop int>>, chains array<struct<source_id bigint, {_MATCHES_SCHEMA}>>"""
MARGIN_GROWTH = 32
# Seeds are split into waves by hash, so that only one wave's shuffle files are on disk at a time.
SEED_WAVES = 2


@dataclass(frozen=True)
class PassageRules:
    """Matching thresholds: a passage has at least `min_words` words and at most `max_edit_share` edits per word.

    A seed is the minimizer of `seed_window` consecutive n-grams of `seed_words` words. Texts always share a seed where
    `seed_words` + `seed_window` - 1 consecutive words match, and often where fewer do. A 20% edit rate may leave
    no more than four consecutive matching words, so by default every 4-gram is a seed.
    """

    min_words: int = 50
    max_edit_share: float = 0.2
    seed_words: int = 4
    seed_window: int = 1

    def __post_init__(self) -> None:
        if (
            not 0
            < self.seed_window
            <= self.seed_words
            <= self.min_words - 2 * self.seed_window + 1
        ):
            raise ValueError(
                "Consecutive seeds must touch, and a passage must be long enough to hold two"
            )


def find_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return word spans (`PASSAGES_SCHEMA`) that also occur in a document with a smaller id. Spans may overlap.

    Full texts are compared word by word after ASCII lowercasing. Repeats within a document are ignored. Null or
    too-short texts and rows with a null id produce no passages. Duplicate ids are resolved by `deduplicate_by_id`,
    and other columns are ignored.
    """
    valid_docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    texts = deduplicate_by_id(valid_docs).select("doc_id", text_or_empty())
    with CheckpointScope(docs.sparkSession) as scope:
        chained = _materialize_chains(texts, rules, scope)
        candidate_ids = chained.selectExpr(
            "explode(array_append(chains.source_id, doc_id)) AS doc_id"
        ).distinct()
        words = scope.store(
            _hash_words(
                texts.join(broadcast_if_small(candidate_ids), "doc_id", "left_semi")
            )
        )
        aligned = scope.store(_align_chains(chained, words, rules, scope))
        seeds = _materialize_uncovered_windows(
            chained, "loose_stretches", words, aligned, rules.seed_words, scope
        )
        rechained = scope.supersede(
            seeds, _chain_anchors(_with_first_occurrence(seeds, scope), rules)
        )
        realigned = _align_chains(rechained, words, rules, scope)
        aligned = scope.keep(scope.store(aligned.union(realigned).distinct()))
        windows = _materialize_uncovered_windows(
            chained, "stretches", words, aligned, rules.min_words, scope
        )
        exact = scope.keep(
            scope.store(
                _merge_consecutive_windows(
                    _with_first_occurrence(windows, scope), rules
                )
            )
        )
    return aligned.unionByName(exact)


def remove_repeated_passages(
    docs: DataFrame, rules: PassageRules = PassageRules(), passages: str = "passages"
) -> DataFrame:
    """Remove the spans found by `find_repeated_passages` from `text` and list them in the `passages` column.

    Any existing column of that name is replaced. Words are removed with their trailing whitespace. Texts without
    repeats, including nulls, are unchanged and get an empty list. Fully duplicated texts become empty. No rows are
    dropped apart from deduplication by id.
    """
    docs = deduplicate_by_id(docs)
    spans_col = temp_column_name("found")
    spans = find_repeated_passages(docs, rules)
    doc_spans = spans.groupBy("doc_id").agg(
        sort_array(collect_list(struct(*spans.columns[1:]))).alias(spans_col)
    )
    return (
        docs.join(broadcast_if_small(doc_spans), "doc_id", "left")
        .withColumn(
            "text",
            when(isnull(spans_col), col("text")).otherwise(
                _remove_spans(col("text"), col(spans_col))
            ),
        )
        .withColumn(passages, coalesce(spans_col, array()))
        .drop(spans_col)
    )


def count_passage_words(passages: Column) -> Column:
    """Count the words covered by a document's sorted passages, counting overlaps once."""

    def add_span(acc: Column, span: Column) -> Column:
        max_stop = greatest(acc["reached"], span["stop"])
        word_count = acc["words"] + max_stop - greatest(acc["reached"], span["start"])
        return struct(word_count.alias("words"), max_stop.alias("reached"))

    return aggregate(passages, expr("struct(0L AS words, 0 AS reached)"), add_span)[
        "words"
    ]


def _remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words covered by `spans`, which must be sorted by start. Return null where `spans` is null."""

    def skip_words(remaining: bytes, num_words: int) -> bytes:
        return (
            b"".join(remaining.split(None, num_words)[num_words:])
            if num_words > 0
            else remaining
        )

    def remove_from_text(
        remaining: bytes, starts: list[int], stops: list[int]
    ) -> bytes:
        segments, cursor = [], 0
        for start, stop in zip(starts, stops, strict=True):
            suffix = skip_words(remaining, start - cursor)
            segments.append(remaining[: len(remaining) - len(suffix)])
            remaining = skip_words(suffix, stop - max(start, cursor))
            cursor = max(cursor, stop)
        return b"".join([*segments, remaining])

    @arrow_udf("binary")
    def remove_spans_udf(
        texts: pa.Array, starts: pa.Array, stops: pa.Array
    ) -> pa.Array:
        rows = zip(texts, starts.to_pylist(), stops.to_pylist(), strict=True)
        return pa.array(
            (
                remove_from_text(doc.as_py(), *bounds) if doc.is_valid else None
                for doc, *bounds in rows
            ),
            pa.binary(),
        )

    affected_text = when(spans.isNotNull(), make_valid_utf8(text).cast("binary"))
    # Mark the UDF nondeterministic, or Spark would copy it into downstream filters and use two Python workers per task.
    return remove_spans_udf.asNondeterministic()(
        affected_text, spans["start"], spans["stop"]
    ).cast("string")


def _seed_batch(
    seeds: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> pa.RecordBatch:
    """Build a `_SEEDS_SCHEMA` batch, where `is_first` marks a seed's first occurrence in its document."""
    is_first = np.zeros(len(seeds), bool)
    is_first[np.unique(combine_hashes([doc_ids, seeds]), return_index=True)[1]] = True
    columns = [seeds.view(np.int64), doc_ids, positions.astype(np.int32), is_first]
    return pa.record_batch(columns, ["seed", "doc_id", "at", "is_first"])


def _materialize_chains(
    texts: DataFrame, rules: PassageRules, scope: CheckpointScope
) -> DataFrame:
    """Match all seeds in `texts`, chain the anchors as `_chain_anchors` does, and checkpoint the result."""
    schema = arrow_schema(_CHAINS_SCHEMA)

    def chain_block(block: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_build_chain_rows(anchors_by_document(block), rules)), schema
        )

    sizes = texts.select(
        octet_length("text").alias("size"), spark_partition_id().alias("reader")
    )
    num_bytes, num_readers = sizes.agg(F.sum("size"), count_distinct("reader")).first()
    parts, block_bytes = seed_layout(
        num_bytes or 0,
        num_readers,
        get_shuffle_partitions(texts.sparkSession),
        SEED_WAVES,
    )
    build_seeds = partial(
        packed_seeds,
        texts,
        rules.seed_words,
        rules.seed_window,
        parts,
        block_bytes=block_bytes,
    )
    with CheckpointScope(texts.sparkSession) as wave_scope:
        matched = [
            wave_scope.store(match_seeds(build_seeds(wave, SEED_WAVES)))
            for wave in range(SEED_WAVES)
        ]
        return scope.store(
            reduce(DataFrame.union, matched)
            .groupBy("block")
            .applyInArrow(chain_block, _CHAINS_SCHEMA)
        )


def _with_first_occurrence(seeds: DataFrame, scope: CheckpointScope) -> DataFrame:
    """Keep the checkpointed seeds found in multiple documents, adding the first `source_id` and `source_at` of each."""
    first_occurrences = (
        seeds.filter("is_first")
        .groupBy("seed")
        .agg(
            F.min("doc_id").alias("source_id"),
            min_by("at", "doc_id").alias("source_at"),
            count("*").alias("n"),
        )
    )
    return seeds.join(
        scope.store(first_occurrences.filter("n > 1").drop("n")).hint("shuffle_hash"),
        "seed",
    )


def _chain_anchors(anchors: DataFrame, rules: PassageRules) -> DataFrame:
    """Compute each document's candidate `chains`, exact spans (`stretches`) and fuzzy spans (`loose_stretches`)."""
    schema = arrow_schema(_CHAINS_SCHEMA)

    def chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fields = np.array(
                [field.to_numpy() for field in batch["anchors"].flatten().flatten()]
            )
            doc_anchors = np.split(
                fields,
                lengths_to_offsets(batch["anchors"].value_lengths())[1:-1],
                axis=1,
            )
            rows = _build_chain_rows(
                zip(batch["doc_id"].to_pylist(), doc_anchors, strict=True), rules
            )
            yield pa.RecordBatch.from_pylist(list(rows), schema)

    grouped = anchors.groupBy("doc_id").agg(
        collect_list(struct("at", "source_id", "source_at")).alias("anchors")
    )
    return grouped.filter("size(anchors) > 1").mapInArrow(chain_batches, _CHAINS_SCHEMA)


def _build_chain_rows(
    documents: Iterable[tuple[int, np.ndarray]], rules: PassageRules
) -> Iterator[Record]:
    for doc_id, anchors in documents:
        if anchors.shape[1] > 1:
            candidates = {
                "stretches": _exact_candidate_spans(anchors[0], rules),
                "loose_stretches": _fuzzy_candidate_spans(anchors[0], rules),
                "chains": list(_build_chains(doc_id, anchors, rules)),
            }
            if any(candidates.values()):
                yield {"doc_id": doc_id} | candidates


def _exact_candidate_spans(
    positions: np.ndarray, rules: PassageRules
) -> list[tuple[int, int]]:
    """Return the word spans that could be exact duplicates: those with a shared seed in every window."""
    positions = np.sort(positions)
    breaks = np.flatnonzero(np.diff(positions) > rules.seed_window)
    starts = np.maximum(positions[np.append(0, breaks + 1)] - rules.seed_window + 1, 0)
    stops = positions[np.append(breaks, -1)] + rules.seed_words + rules.seed_window - 1
    long_enough = stops - starts >= rules.min_words
    return list(
        zip(starts[long_enough].tolist(), stops[long_enough].tolist(), strict=True)
    )


def _fuzzy_candidate_spans(
    positions: np.ndarray, rules: PassageRules
) -> list[tuple[int, int]]:
    """Return spans of at least `min_words` words where shared seeds cover all but `max_edit_share` of the words."""
    size = rules.min_words
    padding = rules.seed_window - 1
    covered = np.zeros(positions.max() + rules.seed_words + padding, bool)
    covered[
        np.maximum(
            positions[:, None] + np.arange(-padding, rules.seed_words + padding), 0
        )
    ] = True
    prefix_sums = lengths_to_offsets(covered)
    windows = np.flatnonzero(
        size - (prefix_sums[size:] - prefix_sums[:-size]) <= rules.max_edit_share * size
    )
    if not len(windows):
        return []
    breaks = np.flatnonzero(np.diff(windows) > size)
    covered_positions = np.flatnonzero(covered)
    starts = covered_positions[prefix_sums[windows[np.append(0, breaks + 1)]]]
    stops = (
        covered_positions[prefix_sums[windows[np.append(breaks, -1)] + size] - 1] + 1
    )
    long_enough = stops - starts >= size
    return list(
        zip(starts[long_enough].tolist(), stops[long_enough].tolist(), strict=True)
    )


def _build_chains(
    doc_id: int, anchors: np.ndarray, rules: PassageRules
) -> Iterator[Record]:
    """Merge adjacent or overlapping seeds on the same diagonal into matches, then chain the matches per source."""
    anchors = anchors[:, anchors[1] != doc_id]
    pos, source, source_pos = anchors
    if not len(pos):
        return
    pos, source, source_pos = anchors[:, np.lexsort((pos, pos - source_pos, source))]
    breaks = np.flatnonzero(
        (np.diff(source) != 0)
        | (np.diff(pos - source_pos) != 0)
        | (np.diff(pos) > rules.seed_words)
    )
    first = np.append(0, breaks + 1)
    last = np.append(breaks, -1)
    merged = np.column_stack(
        [
            source[first],
            pos[first],
            source_pos[first],
            pos[last] - pos[first] + rules.seed_words,
        ]
    )
    # Most sources share a single short match by chance, which cannot form a long enough chain.
    min_span = 2 * rules.seed_words
    same_source = np.diff(merged[:, 0]) == 0
    merged = merged[
        np.append(same_source, False)
        | np.append(False, same_source)
        | (merged[:, 3] >= min_span)
    ]
    for source_id, rows in groupby(merged.tolist(), key=lambda row: row[0]):
        for chain in chain_matches([Match(*row[1:]) for row in rows]):
            if chain[-1].end - chain[0].at >= min_span:
                yield {"source_id": source_id, "matches": chain}


def _hash_words(texts: DataFrame) -> DataFrame:
    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            words = split_words(batch["text"])
            word_hashes = pa.ListArray.from_arrays(
                words.offsets, words.hashes().astype(np.int32)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "words": word_hashes})

    return texts.mapInArrow(hash_batches, "doc_id bigint, words array<int>")


def _prefilter_words(
    words: DataFrame, doc_ids: DataFrame, scope: CheckpointScope
) -> DataFrame:
    """Filter `words` to `doc_ids` if the ids fit in a broadcast, so that the subsequent join shuffles less data."""
    join_keys = scope.store(doc_ids.toDF("doc_id"))
    return (
        words.join(broadcast(join_keys), "doc_id", "left_semi")
        if fits_broadcast(join_keys)
        else words
    )


def _align_chains(
    chained: DataFrame, words: DataFrame, rules: PassageRules, scope: CheckpointScope
) -> DataFrame:
    """Align every chain, retrying with a wider margin whenever the alignment reaches an excerpt boundary."""
    chains = chained.select("doc_id", inline("chains"))
    margin = rules.min_words
    results = []
    while not results or not chains.isEmpty():
        chain_words = _prefilter_words(
            words, chains.selectExpr("explode(array(doc_id, source_id))"), scope
        )
        attempt = scope.store(_align_within_margin(margin, chains, chain_words, rules))
        results.append(attempt.filter("matches IS NULL").drop("matches"))
        chains = attempt.filter("matches IS NOT NULL").select(
            "doc_id", "source_id", "matches"
        )
        margin *= MARGIN_GROWTH
    return reduce(DataFrame.union, results).distinct()


def _align_within_margin(
    margin: int, chains: DataFrame, words: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return each chain's `PASSAGES_SCHEMA` rows, or its `matches` if the alignment exceeds `margin`.

    Each chain carries only its own words plus the margin, which limits data transfer.
    """
    ddl = f"{PASSAGES_SCHEMA}, {_MATCHES_SCHEMA}"
    schema = arrow_schema(ddl)

    def with_excerpt(chains: DataFrame, join_key: str, prefix: str) -> DataFrame:
        offset = f"int(greatest(matches[0].{prefix}at - {margin}L, 0))"
        end = f"element_at(matches, -1).{prefix}at + element_at(matches, -1).length"
        stop = f"int(least({end} + {margin}L, size(words)))"
        excerpt = [
            f"{offset} AS {prefix}offset",
            f"slice(words, {offset} + 1, {stop} - {offset}) AS {prefix}excerpt",
        ]
        has_more = f"{stop} < size(words) AS {prefix}goes_on"
        return chains.join(words.toDF(join_key, "words"), join_key).selectExpr(
            *chains.columns, *excerpt, has_more
        )

    def align_excerpts(
        chain: Record, excerpt: pa.ListScalar, source_excerpt: pa.ListScalar
    ) -> Iterator[Record]:
        offset = chain["offset"]
        source_offset = chain["source_offset"]
        matches = [
            Match(row["at"] - offset, row["source_at"] - source_offset, row["length"])
            for row in chain["matches"]
        ]
        text = excerpt.values.to_numpy().tolist()
        source = source_excerpt.values.to_numpy().tolist()
        more_before = (offset > 0, source_offset > 0)
        more_after = (chain["goes_on"], chain["source_goes_on"])
        try:
            alignments = list(
                align_chain(matches, text, source, more_before, more_after)
            )
        except ExcerptTooShort:
            yield chain
            return
        for alignment in alignments:
            for passage in _extract_passages(alignment, matches, text, source, rules):
                shifted = np.add(
                    passage, [offset, offset, source_offset, source_offset, 0]
                ).tolist()
                yield chain | dict(
                    zip(passage._fields, shifted, strict=True), matches=None
                )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chains = batch.drop_columns(["excerpt", "source_excerpt"]).to_pylist()
            results = map(
                align_excerpts, chains, batch["excerpt"], batch["source_excerpt"]
            )
            yield pa.RecordBatch.from_pylist(
                [passage for passages in results for passage in passages], schema
            )

    return with_excerpt(
        with_excerpt(chains, "source_id", "source_"), "doc_id", ""
    ).mapInArrow(align_batches, ddl)


def _extract_passages(
    alignment: Alignment,
    matches: list[Match],
    text: list[int],
    source: list[int],
    rules: PassageRules,
) -> Iterator[Alignment]:
    """Yield the alignment if it satisfies `rules`. If it has too many edits, yield the segments that do."""

    def is_passage(candidate: Alignment) -> bool:
        length = candidate.stop - candidate.start
        return (
            length >= rules.min_words
            and candidate.edits <= rules.max_edit_share * length
        )

    if is_passage(alignment):
        yield alignment
    elif alignment.stop - alignment.start >= rules.min_words:
        # With this edit cost, an extension improves the score only while it stays within the allowed edit rate.
        edit_cost = 1 / max(rules.max_edit_share, 1 / (MAX_DROP + 1))
        cursor = alignment.start
        for match in matches:
            if cursor <= match.at < alignment.stop:
                (segment,) = align_chain([match], text, source, edit_cost=edit_cost)
                cursor = segment.stop
                if is_passage(segment):
                    yield segment


def _materialize_uncovered_windows(
    chained: DataFrame,
    spans_col: str,
    words: DataFrame,
    aligned: DataFrame,
    size: int,
    scope: CheckpointScope,
) -> DataFrame:
    """Checkpoint as seeds all `size`-word windows in `spans_col` that aligned passages do not fully cover."""

    def hash_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, doc_words in zip(
                batch.drop_columns("words").to_pylist(), batch["words"], strict=True
            ):
                hashes = doc_words.values.to_numpy().view(np.uint32)
                in_span = np.zeros(max(len(hashes) - size + 1, 0), bool)
                uncovered = np.ones(len(hashes), bool)
                for span in row["stretches"]:
                    in_span[span["start"] : span["stop"] - size + 1] = True
                for passage in row["found"] or ():
                    uncovered[passage["start"] : passage["stop"]] = False
                prefix_sums = lengths_to_offsets(uncovered)
                if len(
                    starts := np.flatnonzero(
                        in_span & (prefix_sums[size:] > prefix_sums[:-size])
                    )
                ):
                    yield _seed_batch(
                        ngram_hashes(hashes, size)[starts],
                        np.full(len(starts), row["doc_id"]),
                        starts,
                    )

    aligned_spans = aligned.groupBy("doc_id").agg(
        collect_list(struct("start", "stop")).alias("found")
    )
    spans = chained.select("doc_id", col(spans_col).alias("stretches")).filter(
        "size(stretches) > 0"
    )
    spans_with_words = spans.join(
        _prefilter_words(words, spans.select("doc_id"), scope), "doc_id"
    )
    return scope.store(
        spans_with_words.join(aligned_spans, "doc_id", "left").mapInArrow(
            hash_windows, _SEEDS_SCHEMA
        )
    )


def _merge_consecutive_windows(windows: DataFrame, rules: PassageRules) -> DataFrame:
    """Merge consecutive duplicate windows into exact-match `PASSAGES_SCHEMA` rows."""
    duplicates = windows.filter("doc_id != source_id").withColumn(
        "shift", expr("source_at - at")
    )
    run_id = col("at") - row_number().over(
        Window.partitionBy("doc_id").orderBy("source_id", "shift", "at")
    )
    return (
        duplicates.withColumn("run", run_id)
        .groupBy("doc_id", "source_id", "shift", "run")
        .agg(F.min("at").alias("start"), (F.max("at") + rules.min_words).alias("stop"))
        .selectExpr(
            "*",
            "start + shift AS source_start",
            "stop + shift AS source_stop",
            "0 AS edits",
        )
        .drop("shift", "run")
    )
