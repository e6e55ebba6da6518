"""Tables that are sorted and range-partitioned by key, rather than hash-partitioned.

Keys with a common prefix are adjacent, so aggregating by prefix needs no further shuffle. Range bounds are quantiles
of a sample, so a frequent prefix is spread over as many partitions as it needs. Keys, values and rows use the same
format as in `partitioned`; a partition has one row per key width.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np

from deedmart.llm.partitioned import (
    Groups,
    Record,
    changes,
    columns,
    rows_by_partition,
    argsort_high_bits,
)


def range_bounds(sample: np.ndarray, num_ranges: int) -> np.ndarray:
    """Return the lower bound of every range except the first, chosen to split the sample evenly."""
    size = sample.shape[1]
    return (
        columns(
            sample,
            np.lexsort(sample[::-1])[np.arange(1, num_ranges) * size // num_ranges],
        )
        if size
        else sample
    )


class SortedGroups(Groups):
    """Groups of equal keys in lexicographic order, range-partitioned at `bounds`.

    Keys may be dictionary-encoded as indices into the ascending `dictionary`, which leaves fewer bits to sort.
    """

    def __init__(
        self,
        keys: np.ndarray,
        bounds: np.ndarray | None = None,
        dictionary: np.ndarray | None = None,
    ):
        self._keys = keys
        self._bounds = bounds
        self._names = dictionary
        self._fused = _build_composite_keys(keys)

    @cached_property
    def _sorted(self) -> np.ndarray:
        return np.sort(self._fused.tags)

    @cached_property
    def _is_new(self) -> np.ndarray:
        return changes(self._sorted[None])

    @cached_property
    def _order(self) -> np.ndarray:
        """The indices that sort the keys. Only needed to reorder values; also sets `_sorted` as a side effect."""
        packed, bits, _ = self._fused
        shift = np.uint64(64 - max(bits, 1))
        order = argsort_high_bits(shifted := packed << shift)
        if bits + len(packed).bit_length() <= 64:
            self._sorted = np.right_shift(shifted, shift, out=shifted)
            return order
        # Sorting by the high bits leaves the packed keys nearly sorted, so a stable sort finishes quickly.
        packed = packed.take(order, out=shifted, mode="clip")
        refinement = packed.argsort(kind="stable")
        self._sorted = packed.take(refinement)
        return order.take(refinement)

    def keys_at(self, indices: np.ndarray) -> np.ndarray:
        """Return the decoded keys at the given input indices."""
        return self._named(columns(self._keys, indices))

    def _named(self, keys: np.ndarray) -> np.ndarray:
        return keys if self._names is None else self._names.take(keys)

    def distinct(self) -> np.ndarray:
        if not self._fused.layout:
            return self.keys_at(self._order.take(self._starts))
        packed = self._sorted.take(self._starts)
        keys = np.empty((len(self._keys), len(self._starts)), self._keys.dtype)
        for field, (min_value, bits) in zip(
            keys[::-1], self._fused.layout[::-1], strict=True
        ):
            np.bitwise_and(
                packed, np.uint64((1 << bits) - 1), out=field, casting="unsafe"
            )
            field += min_value
            packed >>= np.uint64(bits)
        return self._named(keys)

    def by_part(self) -> Iterator[tuple[Record, tuple[int, int]]]:
        keys = self.distinct()
        formats = [np.result_type(keys, self._bounds)] * len(keys)
        key_records, bounds = (
            np.rec.fromarrays(matrix, formats=formats)
            for matrix in (keys, self._bounds)
        )
        return rows_by_partition(keys, np.append(0, key_records.searchsorted(bounds)))


def lookup_sorted(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up `query_keys` in the sorted `keys` and return their `values`, or 0 for missing keys."""
    if not keys.shape[1]:
        return np.zeros((len(values), query_keys.shape[1]), values.dtype)
    packed_keys, packed_queries = np.split(
        _build_composite_keys(np.hstack([keys, query_keys])).tags, [keys.shape[1]]
    )
    indices = packed_keys.searchsorted(packed_queries)
    return columns(values, indices) * (
        packed_keys.take(indices, mode="clip") == packed_queries
    )


class _CompositeKeys(NamedTuple):
    """Composite keys packed into order-preserving unsigned integers (`tags`) of width `bits`.

    If the packing is reversible, `layout` holds the minimum value and bit width of each key field.
    """

    tags: np.ndarray
    bits: int
    layout: list[tuple[int, int]]


def _build_composite_keys(keys: np.ndarray) -> _CompositeKeys:
    packed = np.zeros(keys.shape[1], np.uint64)
    bits = 0
    layout = []
    for field in keys if len(packed) else ():
        min_value = int(field.min())
        field = (field - min_value).view(f"u{field.itemsize}")
        layout.append((min_value, field_bits := int(field.max()).bit_length()))
        if bits + field_bits > 64:
            packed, bits = _ranks(packed)
        if bits + field_bits > 64:
            field, field_bits = _ranks(field)
        packed <<= np.uint64(field_bits)
        packed |= field
        bits += field_bits
    return _CompositeKeys(
        packed, bits, layout if sum(width for _, width in layout) <= 64 else []
    )


def _ranks(values: np.ndarray) -> tuple[np.ndarray, int]:
    distinct, ranks = np.unique(values, return_inverse=True)
    return ranks.view(np.uint64), len(distinct).bit_length()
