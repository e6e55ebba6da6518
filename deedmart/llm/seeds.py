"""Match every seed (a sampled n-gram hash) in a corpus to its first occurrence.

A corpus has about as many seeds as words, so one Spark row per seed would cost several times more than the rest of
the search. Instead, each block of texts emits one packed record array per hash partition and receives its anchors in
the same format. To avoid skew, a block sends at most two occurrences of a seed for matching and holds back the rest.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from deedmart.llm.partitioned import num_partitions_for
from deedmart.llm.words import (
    CHUNK_BYTES,
    ngram_hashes,
    lengths_to_offsets,
    rebatch_by_size,
    split_words,
)

# Approximate limit on the text covered by one hash partition of a wave. Several partitions per task balance the load.
PARTITION_BYTES = 4 << 20
PARTITIONS_PER_TASK = 8
# A block emits one row per partition, so aim for this much text per row, up to what fits in a task's memory.
ROW_BYTES = 4 << 10
MAX_BLOCK_BYTES = 8 << 20

_SEED_DTYPE = np.dtype([("seed", "<u8"), ("at", "<i4"), ("doc_id", "<i8")])
_ANCHOR_DTYPE = np.dtype(
    [("at", "<i4"), ("doc_id", "<i8"), ("source_at", "<i4"), ("source_id", "<i8")]
)


def seed_layout(
    text_bytes: int, num_read_tasks: int, num_match_tasks: int, waves: int
) -> tuple[int, int]:
    """Return the partition count and block size in bytes for the given text size and task counts.

    The two are chosen together. Otherwise the block and partition counts would both grow with the corpus or cluster,
    and the row count with their product, until each row held a single seed.
    """
    typical_block_bytes = min(text_bytes // max(num_read_tasks, 1), CHUNK_BYTES)
    parts = max(
        num_partitions_for(text_bytes, waves * PARTITION_BYTES),
        min(PARTITIONS_PER_TASK * num_match_tasks, typical_block_bytes // ROW_BYTES),
    )
    return parts, min(max(parts * ROW_BYTES, CHUNK_BYTES), MAX_BLOCK_BYTES)


def packed_seeds(
    texts: DataFrame,
    size: int,
    window: int,
    parts: int,
    wave: int = 0,
    waves: int = 1,
    block_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Extract one wave of seeds, packed into one row per `block` and `part`.

    Seeds are minimizers: the smallest hash among `window` consecutive n-grams of `size` words. `seeds` contains the
    occurrences sent for matching, and `held` the rest, anchored to their first occurrence in the block.
    """
    span = size + window - 1

    def extract_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, block_bytes):
            words = split_words(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            if len(words.codes) < span:
                continue
            ngrams = ngram_hashes(words.hashes(), size)
            row_indices = np.repeat(np.arange(len(batch)), np.diff(words.offsets))
            selected = np.flatnonzero(
                row_indices[: len(row_indices) - span + 1] == row_indices[span - 1 :]
            )
            if window > 1:
                selected = np.unique(
                    selected
                    + sliding_window_view(ngrams, window).argmin(axis=1)[selected]
                )
            selected = selected[ngrams[selected].astype(np.uint16) % waves == wave]
            if len(selected := selected[np.argsort(ngrams[selected])]):
                row_indices = row_indices[selected]
                seeds = _to_structured_array(
                    _SEED_DTYPE,
                    ngrams[selected],
                    selected - words.offsets[row_indices],
                    doc_ids[row_indices],
                )
                yield _partition_seeds(seeds, int(doc_ids[0]), parts)

    return texts.mapInArrow(
        extract_seeds, "part bigint, block bigint, seeds binary, held binary"
    )


def match_seeds(packed_df: DataFrame) -> DataFrame:
    """Replace the `seeds` column of `packed_seeds` with `anchors` for the seeds found in multiple documents."""

    def match_partition(partition: pa.Table) -> pa.Table:
        seeds = _deserialize_records(partition["seeds"], _SEED_DTYPE)
        sort_order = np.argsort(seeds["seed"])
        indices, anchors, is_shared = _find_repeated_seeds(seeds, sort_order)
        shared = np.flatnonzero(is_shared)
        shared = shared[np.argsort(indices[shared])]
        row_offsets = (
            lengths_to_offsets(pc.binary_length(partition["seeds"]).to_numpy())
            // _SEED_DTYPE.itemsize
        )
        packed_anchors = _serialize_records(
            anchors.take(shared), np.searchsorted(indices[shared], row_offsets)
        )
        return partition.select(["block", "held"]).append_column(
            "anchors", packed_anchors
        )

    matched_df = packed_df.groupBy("part").applyInArrow(
        match_partition, "block bigint, held binary, anchors binary"
    )
    return matched_df.filter("length(held) > 0 OR length(anchors) > 0")


def anchors_by_document(block: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (document id, anchors) from one block of `match_seeds` output. Runs inside a task.

    Each anchors array has three rows: `at`, `source_id` and `source_at`.
    """
    sent, held = (
        _deserialize_records(block[name], _ANCHOR_DTYPE) for name in ("anchors", "held")
    )
    if not len(sent):
        return
    doc_ids = np.union1d(sent["doc_id"], held["doc_id"])

    def encode_keys(ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(doc_ids, ids) << 32 | positions

    sent_keys = encode_keys(sent["doc_id"], sent["at"])
    lookup_keys = encode_keys(held["source_id"], held["source_at"])
    source_indices = (
        pc.index_in(pa.array(lookup_keys), pa.array(sent_keys)).fill_null(-1).to_numpy()
    )
    held = held[source_indices >= 0]
    sources = sent.take(
        np.append(np.arange(len(sent)), source_indices[source_indices >= 0])
    )
    anchor_keys = np.append(sent_keys, encode_keys(held["doc_id"], held["at"]))
    sort_order = np.argsort(anchor_keys)
    fields = np.array(
        [anchor_keys & 0xFFFFFFFF, sources["source_id"], sources["source_at"]]
    ).take(sort_order, axis=1)
    doc_starts = np.searchsorted(
        anchor_keys[sort_order], np.arange(1, len(doc_ids)) << 32
    )
    yield from zip(doc_ids.tolist(), np.split(fields, doc_starts, axis=1), strict=True)


def _partition_seeds(seeds: np.ndarray, block_id: int, parts: int) -> pa.RecordBatch:
    """Partition a block's sorted seeds by hash range.

    Only the first occurrence of each seed is sent for matching, plus one from another document if there is any.
    """
    indices, anchors, _ = _find_repeated_seeds(seeds, np.arange(len(seeds)))
    is_cross_doc = anchors["doc_id"] != anchors["source_id"]
    is_held = is_cross_doc | (anchors["at"] != anchors["source_at"])
    cross_doc_indices = np.flatnonzero(is_cross_doc)
    is_held[cross_doc_indices[_is_new(seeds["seed"][indices[cross_doc_indices]])]] = (
        False
    )
    sent = seeds.take(np.delete(np.arange(len(seeds)), indices[is_held]))
    partition_ids = (sent["seed"] >> 32).astype(np.int64) * parts >> 32
    starts = np.flatnonzero(_is_new(partition_ids))
    # Attach the held occurrences to a single row, chosen by hash so that it varies between blocks.
    held_row_index = int(
        np.bitwise_xor.reduce(sent["seed"]) >> 16 ^ np.int64(block_id).view(np.uint64)
    ) % len(starts)
    return pa.record_batch(
        {
            "part": partition_ids[starts],
            "block": np.full(len(starts), block_id),
            "seeds": _serialize_records(sent, np.append(starts, len(sent))),
            "held": _serialize_records(
                anchors[is_held],
                (np.arange(len(starts) + 1) > held_row_index) * is_held.sum(),
            ),
        }
    )


def _find_repeated_seeds(
    seeds: np.ndarray, sort_order: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices of repeated seeds in `sort_order`, their anchors, and a mask of those in multiple documents."""
    is_new = _is_new(seeds["seed"][sort_order])
    repeated = np.flatnonzero(~(is_new & np.append(is_new[1:], True)))
    indices = sort_order[repeated]
    is_new = is_new[repeated]
    starts = np.flatnonzero(is_new)
    group_ids = np.cumsum(is_new) - 1
    doc_ids = seeds["doc_id"][indices]
    positions = seeds["at"][indices]
    source_ids, max_ids = (
        ufunc.reduceat(doc_ids, starts)[group_ids] for ufunc in (np.minimum, np.maximum)
    )
    source_positions = np.minimum.reduceat(
        np.where(doc_ids == source_ids, positions, np.iinfo(np.int32).max), starts
    )[group_ids]
    return (
        indices,
        _to_structured_array(
            _ANCHOR_DTYPE, positions, doc_ids, source_positions, source_ids
        ),
        source_ids < max_ids,
    )


def _is_new(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _to_structured_array(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _serialize_records(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize the records between each pair of consecutive offsets into one binary value."""
    buffers = [(offsets * records.itemsize).astype(np.int32), records.view(np.uint8)]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _deserialize_records(values: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(values.to_numpy()), dtype)
