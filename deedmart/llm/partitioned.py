"""Distributed aggregation and lookups for tables with roughly one entry per corpus token.

Storing each entry as a Spark row would take several times the size of the text. Instead, each task deduplicates its
keys and emits one compressed array per hash partition, which Spark then shuffles and groups. A task emits each key
only once regardless of its frequency, so hot keys cannot cause partition skew.

Keys are tuples of non-negative integers, and values are tuples of numbers. Both are stored as matrices with one
column per entry. Tables follow `TABLE_SCHEMA`, where `width` is the key length. Each table row holds one `field` for
a subset of a partition's keys.
"""

import math
import struct
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from itertools import groupby, pairwise
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedmart.llm.memory import reuse_freed_arrays
from deedmart.llm.words import lengths_to_offsets, mix64

PARTITION_COLUMNS = ("part",)
SUMS_SCHEMA = "width int, part bigint, keys binary, values binary"
TABLE_SCHEMA = f"{SUMS_SCHEMA}, field int"

Record = dict[str, Any]

# Header of a packed matrix: column count, row count and dtype.
_HEADER_FORMAT = "<IIc"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
# Use two hash seeds, because keys in the same partition share the high bits of the partitioning hash.
_ACROSS_PARTS, _WITHIN_PART = 1, 1 << 32


def downcast_integers(array: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to int32 if they all fit, otherwise to int64."""
    return array.astype(
        np.int32 if array.max(initial=0) < 2**31 else np.int64, copy=False
    )


def pack(matrix: np.ndarray) -> bytes:
    """Compress a numeric matrix, encoding each row's byte planes separately and skipping all-zero planes."""
    return next(pack_ranges(matrix, [(0, matrix.shape[1])]))


def pack_ranges(
    matrix: np.ndarray, ranges: Iterable[tuple[int, int]]
) -> Iterator[bytes]:
    """Compress each column range separately, in the same format as `pack`."""
    matrix, itemsize = np.ascontiguousarray(matrix), matrix.itemsize
    mask = (
        np.bitwise_or.reduce(matrix.view(f"u{itemsize}"), axis=1)
        .view(np.uint8)
        .reshape(-1, itemsize)
        > 0
    )
    all_planes = matrix.view(np.uint8).reshape(*matrix.shape, itemsize)
    planes = [all_planes[row, :, byte].copy().data for row, byte in np.argwhere(mask)]
    # The compression gain comes from entropy coding; searching for repeated sequences would only add time.
    params = zstandard.ZstdCompressionParameters(
        compression_level=1, hash_log=6, min_match=7
    )
    compressor = zstandard.ZstdCompressor(compression_params=params)
    for start, stop in ranges:
        stream = compressor.compressobj(size=len(planes) * (stop - start))
        chunks = [
            struct.pack(
                _HEADER_FORMAT, stop - start, len(matrix), matrix.dtype.char.encode()
            ),
            mask.tobytes(),
        ]
        for plane in planes:
            chunks += [
                stream.compress(plane[start:stop]),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
        yield b"".join([*chunks, stream.flush()])


def unpack(packed: bytes, dtype: type | None = None) -> np.ndarray:
    return np.asarray(unpack_all([packed])[0], dtype)


def unpack_all(chunks: Iterable[bytes]) -> tuple[np.ndarray, list[int]]:
    """Unpack and concatenate matrices column-wise. Also return their start offsets, followed by the end offset."""
    decompressor = zstandard.ZstdDecompressor()
    matrices = []
    sizes = []

    def read_layout(packed: bytes) -> tuple[int, np.dtype, bytes]:
        _, rows, type_code = struct.unpack_from(_HEADER_FORMAT, packed)
        dtype = np.dtype(type_code.decode())
        return (
            rows,
            dtype,
            packed[_HEADER_BYTES : _HEADER_BYTES + rows * dtype.itemsize],
        )

    for (rows, dtype, mask), group in groupby(chunks, read_layout):
        positions = [
            divmod(i, dtype.itemsize) for i, is_used in enumerate(mask) if is_used
        ]
        decompressed = []
        for packed in group:
            sizes.append(struct.unpack_from(_HEADER_FORMAT, packed)[0])
            payload = decompressor.decompress(
                memoryview(packed)[_HEADER_BYTES + len(mask) :]
            )
            decompressed.append(
                np.frombuffer(payload, np.uint8).reshape(len(positions), sizes[-1])
            )
        planes = _concat_columns(decompressed)
        all_planes = np.zeros((rows, planes.shape[1], dtype.itemsize), np.uint8)
        for (row, byte), plane in zip(positions, planes, strict=True):
            all_planes[row, :, byte] = plane
        matrices.append(all_planes.view(dtype)[:, :, 0])
    return _concat_columns(matrices), lengths_to_offsets(sizes).tolist()


def pack_keys(keys: np.ndarray) -> bytes:
    """Pack keys that are sorted by their first component, delta-encoding that component."""
    return b"\1" + pack(
        np.vstack([np.diff(keys[0], prepend=keys.dtype.type(0)), keys[1:]])
    )


def unpack_keys(packed: bytes) -> np.ndarray:
    """Unpack a row's `keys` column. The first byte flags whether it is delta-encoded."""
    keys = unpack(packed[1:])
    if packed[0]:
        np.cumsum(keys[0], dtype=keys.dtype, out=keys[0])
    return keys


def _unpack_shuffled_keys(rows: list[Record]) -> tuple[np.ndarray, list[int]]:
    """Apply `unpack_all` to the `keys` of rows produced by `rows_by_partition`."""
    return unpack_all(row["keys"][1:] for row in rows)


def _concat_columns(matrices: list[np.ndarray]) -> np.ndarray:
    return matrices[0] if len(matrices) == 1 else np.concatenate(matrices, axis=1)


def columns(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Select the columns at `indices`. Taking them row by row is several times faster than fancy indexing."""
    selected = np.empty((len(matrix), len(indices)), matrix.dtype)
    for row, target in zip(matrix, selected, strict=True):
        row.take(indices, out=target, mode="clip")
    return selected


def _hashes(keys: np.ndarray, seed: int) -> np.ndarray:
    """Compute a 64-bit hash of each key, with well-mixed high bits."""
    factors = mix64(np.arange(seed, seed + len(keys), dtype=np.uint64)) | np.uint64(1)
    hashes = np.multiply(keys[0], factors[0], dtype=np.uint64, casting="unsafe")
    for component, factor in zip(keys[1:], factors[1:], strict=True):
        hashes += np.multiply(component, factor, dtype=np.uint64, casting="unsafe")
    return hashes


def argsort_high_bits(sort_keys: np.ndarray) -> np.ndarray:
    """Sort unsigned `sort_keys` in place and return their original indices. Up to 32 low bits are cleared.

    Embedding the indices in those bits and sorting directly is several times faster than an indirect sort.
    """
    low_mask = np.uint64((1 << len(sort_keys).bit_length()) - 1)
    order = np.arange(len(sort_keys), dtype=np.uint64)
    sort_keys &= ~low_mask
    sort_keys |= order
    sort_keys.sort()
    np.bitwise_and(sort_keys, low_mask, out=order)
    sort_keys &= ~low_mask
    return order.view(np.int64)


def changes(keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first key in each run of equal keys."""
    is_new = np.zeros(keys.shape[1], bool)
    is_new[:1] = True
    for component in keys:
        is_new[1:] |= component[1:] != component[:-1]
    return is_new


class Groups(ABC):
    """Grouped keys: `_order` makes equal keys adjacent, and `_is_new` marks the start of each group."""

    _order: np.ndarray
    _is_new: np.ndarray

    @cached_property
    def _starts(self) -> np.ndarray:
        return np.flatnonzero(self._is_new)

    @abstractmethod
    def distinct(self) -> np.ndarray:
        """Return one key per group."""

    @abstractmethod
    def by_part(self) -> Iterator[tuple[Record, tuple[int, int]]]:
        """Apply `rows_by_partition` to the `distinct` keys."""

    def numbers(self) -> np.ndarray:
        """Return the group ID of each input key, which is its index in the `distinct` keys."""
        group_ids = np.empty(len(self._order), np.uint32)
        increments = self._is_new.astype(np.uint32)
        increments[:1] = 0
        group_ids[self._order] = np.cumsum(increments, dtype=np.uint32, out=increments)
        return group_ids.astype(np.intp)

    def sums(self, values: np.ndarray | None) -> np.ndarray:
        """Sum `values` by group, or return the group sizes if `values` is None."""
        if values is None:
            return downcast_integers(np.diff(self._starts, append=len(self._is_new)))[
                None
            ]
        if values.dtype.kind == "f":
            return np.add.reduceat(columns(values, self._order), self._starts, axis=1)
        return downcast_integers(
            np.array(
                [segment_sums(row.take(self._order), self._starts) for row in values]
            )
        )

    def partial_sums(self, values: np.ndarray | None = None) -> Iterator[Record]:
        """Yield the `sums` as `SUMS_SCHEMA` rows for `merge_sums`."""
        sums = self.sums(values)
        rows = list(self.by_part())
        for (row, _), packed in zip(
            rows, pack_ranges(sums, [key_range for _, key_range in rows]), strict=True
        ):
            yield row | {"values": packed}


class _HashedGroups(Groups):
    """Group equal keys with a single sort of their hashes, resolving any hash collisions.

    `parts` is the number of target partitions. Omit it if the keys already belong to a single partition.
    """

    def __init__(self, keys: np.ndarray, parts: int | None = None):
        self._parts = parts
        self._tags = hashes = _hashes(keys, _ACROSS_PARTS if parts else _WITHIN_PART)
        order = argsort_high_bits(hashes)
        self._keys = columns(keys, order)
        is_new = changes(self._keys)
        if len(
            collisions := np.unique(
                hashes[1:][is_new[1:] & (hashes[1:] == hashes[:-1])]
            )
        ):
            runs = map(
                np.arange,
                hashes.searchsorted(collisions),
                hashes.searchsorted(collisions, "right"),
            )
            indices = np.concatenate(list(runs))
            sorted_indices = indices[
                np.lexsort([*self._keys[:, indices], hashes[indices]])
            ]
            order[indices], self._keys[:, indices] = (
                order[sorted_indices],
                self._keys[:, sorted_indices],
            )
            is_new = changes(self._keys)
        self._order, self._is_new = order, is_new

    def distinct(self) -> np.ndarray:
        return columns(self._keys, self._starts)

    def by_part(self) -> Iterator[tuple[Record, tuple[int, int]]]:
        parts = self._parts
        lower_bounds = np.arange(parts, dtype=np.uint64) * np.uint64(
            2**32
        ) // np.uint64(parts) << np.uint64(32)
        return rows_by_partition(
            self.distinct(),
            self._starts.searchsorted(self._tags.searchsorted(lower_bounds)),
        )


def segment_sums(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum integer `counts` over the consecutive segments that begin at `starts`."""
    return np.diff(lengths_to_offsets(counts).take(np.append(starts, len(counts))))


def rows_by_partition(
    keys: np.ndarray, starts: np.ndarray
) -> Iterator[tuple[Record, tuple[int, int]]]:
    """Split `keys` at `starts` and yield a packed row and column range for each non-empty partition, in order."""
    bounds = np.append(starts, keys.shape[1])
    partition_ids = np.flatnonzero(np.diff(bounds)).tolist()
    ranges = list(pairwise(np.unique(bounds).tolist()))
    for part, packed, key_range in zip(
        partition_ids, pack_ranges(keys, ranges), ranges, strict=True
    ):
        yield {"width": len(keys), "part": part, "keys": b"\0" + packed}, key_range


def num_partitions_for(num_entries: int, entries_per_task: int) -> int:
    return max(1, math.ceil(num_entries / entries_per_task))


def arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def partial_sums(
    keys: np.ndarray, values: np.ndarray | None, parts: int
) -> Iterator[Record]:
    """Sum `values` by key (or count keys if None) within a task, returning `SUMS_SCHEMA` rows for `merge_sums`."""
    return _HashedGroups(keys, parts).partial_sums(values)


def table_row(field: int, keys: np.ndarray, values: np.ndarray) -> Record:
    """Build a table row within a task, omitting `part` and `width`.

    Keys are sorted by their first component so that short keys compress better.
    """
    order = argsort_high_bits(keys[0].astype(np.uint64) << np.uint64(32))
    return {
        "field": field,
        "keys": pack_keys(columns(keys, order)),
        "values": pack(values.take(order)[None]),
    }


def merge_sums(
    partial_df: DataFrame,
    finalize: Callable[[int, np.ndarray, np.ndarray], Iterable[Record]],
    ddl: str = TABLE_SCHEMA,
    group_keys: Callable[[np.ndarray], Groups] = _HashedGroups,
) -> DataFrame:
    """Merge `partial_sums` of a single key width into a table.

    `finalize` converts a partition's ID, keys and sums into output rows.
    """
    schema = arrow_schema(ddl)

    def sum_by_key(rows: list[Record]) -> tuple[np.ndarray, np.ndarray]:
        groups = group_keys(_unpack_shuffled_keys(rows)[0])
        sums = groups.sums(unpack_all(row["values"] for row in rows)[0])
        return groups.distinct(), sums

    def merge_partition(partition_key: tuple, rows: pa.Table) -> pa.Table:
        reuse_freed_arrays()
        part, (keys, sums) = partition_key[0].as_py(), sum_by_key(rows.to_pylist())
        output_rows = [
            row | {"width": len(keys), "part": part}
            for row in finalize(part, keys, sums)
        ]
        return pa.Table.from_pylist(output_rows, schema)

    return partial_df.groupBy(*PARTITION_COLUMNS).applyInArrow(merge_partition, ddl)


def _lookup_values(
    query_keys: np.ndarray, table_rows: list[Record], fields: Sequence[int]
) -> np.ndarray:
    """Look up the `fields` of `query_keys` in `table_rows`, defaulting to 0 where missing."""
    bits = query_keys.shape[1].bit_length() + 2

    def hash_to_buckets(keys: np.ndarray) -> np.ndarray:
        return (_hashes(keys, _WITHIN_PART) >> np.uint64(64 - bits)).view(np.int64)

    bloom_filter = np.zeros(1 << bits, bool)
    bloom_filter[hash_to_buckets(query_keys)] = True
    keys, values = [query_keys], []
    for row in table_rows:
        row_keys = unpack_keys(row["keys"])
        candidates = np.flatnonzero(bloom_filter.take(hash_to_buckets(row_keys)))
        keys.append(columns(row_keys, candidates))
        values.append(unpack(row["values"])[0].take(candidates))
    group_ids = _HashedGroups(_concat_columns(keys)).numbers()
    query_ids, *candidate_ids = np.split(
        group_ids, lengths_to_offsets([chunk.shape[1] for chunk in keys])[1:-1]
    )
    values_by_group = np.zeros(
        (len(fields), group_ids.max() + 1), np.result_type(np.int32, *values)
    )
    # `row_keys` is reused here for the values of each row's candidate keys.
    for row, ids, row_keys in zip(table_rows, candidate_ids, values, strict=True):
        values_by_group[fields.index(row["field"])][ids] = row_keys
    return columns(values_by_group, query_ids)


def look_up(
    blocks_df: DataFrame,
    column: str,
    table: DataFrame,
    parts: int,
    fields: Sequence[int],
    finalize: Callable[[Record, np.ndarray], Iterable[Record]],
    ddl: str,
) -> DataFrame:
    """Look up the keys packed in `column` of `blocks_df` in a hash-partitioned `table`.

    `finalize` receives a row and a matrix of the `fields` (0 where missing) and returns rows with schema `ddl`.
    """

    def build_queries(block: Record) -> list[Groups]:
        return [_HashedGroups(unpack(block[column]), parts)]

    def get_values(query_keys: np.ndarray, table_rows: list[Record]) -> np.ndarray:
        return _lookup_values(query_keys, table_rows, fields)

    def expand_results(
        block: Record, queries: list[Groups], results: list[np.ndarray]
    ) -> Iterable[Record]:
        return finalize(block, columns(results[0], queries[0].numbers()))

    lookup_df = table.where(col("field").isin(*fields))
    return exchange(
        blocks_df,
        [column],
        build_queries,
        LookupSource(lookup_df, len(fields), get_values),
        expand_results,
        ddl,
    )


class LookupSource(NamedTuple):
    """A lookup table, its field count, and a function that reads keys' values from rows of their partition and width."""

    table: DataFrame
    fields: int
    values_of: Callable[[np.ndarray, list[Record]], np.ndarray]


def exchange(
    blocks_df: DataFrame,
    needed: Sequence[str],
    build_queries: Callable[[Record], Iterable[Groups]],
    source: LookupSource,
    finalize: Callable[[Record, list[Groups], list[np.ndarray]], Iterable[Record]],
    ddl: str,
) -> DataFrame:
    """Run a distributed lookup against `source` for each row of `blocks_df`, identified by its `block` column.

    `build_queries` builds a row's key groups from its `needed` columns. `finalize` receives the full row, those
    queries and, for each query, a matrix of values for its distinct keys. It returns rows with schema `ddl`.
    """
    table, fields, get_values = source
    request_ddl = "width int, part bigint, block bigint, question int, keys binary"
    response_ddl = "block bigint, question int, part bigint, values binary"
    request_schema, response_schema, schema = map(
        arrow_schema, (request_ddl, response_ddl, ddl)
    )

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in records(batches):
            for query_id, groups in enumerate(build_queries(block)):
                requests = [
                    row | {"block": block["block"], "question": query_id}
                    for row, _ in groups.by_part()
                ]
                yield pa.RecordBatch.from_pylist(requests, request_schema)

    def serve_requests(requests: pa.Table, entries: pa.Table) -> pa.Table:
        reuse_freed_arrays()
        request_rows = requests.to_pylist()
        table_rows = entries.to_pylist()
        responses = []
        for width in {row["width"] for row in request_rows}:
            width_requests = [row for row in request_rows if row["width"] == width]
            keys, bounds = _unpack_shuffled_keys(width_requests)
            packed = pack_ranges(
                get_values(keys, [r for r in table_rows if r["width"] == width]),
                pairwise(bounds),
            )
            responses += [
                row | {"values": values}
                for row, values in zip(width_requests, packed, strict=True)
            ]
        return pa.Table.from_pylist(responses, response_schema)

    def merge_responses(responses: pa.Table, block_table: pa.Table) -> pa.Table:
        reuse_freed_arrays()
        (block,) = block_table.to_pylist()
        rows = sorted(responses.to_pylist(), key=lambda r: r["part"])
        queries = list(build_queries(block))
        results = []
        for query_id in range(len(queries)):
            chunks = [row["values"] for row in rows if row["question"] == query_id]
            results.append(
                unpack_all(chunks)[0] if chunks else np.zeros((fields, 0), np.int32)
            )
        return pa.Table.from_pylist(list(finalize(block, queries, results)), schema)

    requests = (
        blocks_df.select("block", *needed)
        .mapInArrow(emit_requests, request_ddl)
        .groupBy(*PARTITION_COLUMNS)
    )
    lookup_df = table.select(*arrow_schema(TABLE_SCHEMA).names)
    responses_df = requests.cogroup(lookup_df.groupBy(*PARTITION_COLUMNS)).applyInArrow(
        serve_requests, response_ddl
    )
    return (
        responses_df.groupBy("block")
        .cogroup(blocks_df.groupBy("block"))
        .applyInArrow(merge_responses, ddl)
    )


def records(batches: Iterable[pa.RecordBatch]) -> Iterator[Record]:
    """Yield the rows of Arrow batches, converting one at a time because each row may be large."""
    reuse_freed_arrays()
    for batch in batches:
        for index in range(len(batch)):
            yield from batch.slice(index, 1).to_pylist()
