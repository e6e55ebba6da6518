"""Executor-side helpers that tokenize Arrow batches of text into arrays of word hashes."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST, _SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. The word hashes of text `i` are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return self.vocabulary[self.codes]


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split and merge batches to about `max_bytes` of text each. Only a batch's last row can take it over the limit."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        byte_offsets = buffered_bytes + lengths_to_offsets(
            pc.binary_length(batch[column]).to_numpy().astype(np.int64) + 1
        )
        split_points = [0, *np.flatnonzero(np.diff(byte_offsets // max_bytes)) + 1]
        for start, stop in pairwise(split_points):
            output_batch = _concat_batches([*buffer, batch.slice(start, stop - start)])
            buffer = []
            yield output_batch
        if split_points[-1] < len(batch):
            buffer.append(batch.slice(split_points[-1]))
        buffered_bytes = byte_offsets[-1] % max_bytes
    if buffer:
        yield _concat_batches(buffer)


def _concat_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    if len(batches) == 1:
        return batches[0]
    columns = zip(*(batch.columns for batch in batches), strict=True)
    return pa.record_batch(
        list(map(pa.concat_arrays, columns)), schema=batches[0].schema
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters, split on ASCII whitespace, and compute a 64-bit hash of each distinct word."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    distinct_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    vocabulary = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
    )
    return TokenizedTexts(
        vocabulary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection in which every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _FIRST
    values = (values ^ (values >> np.uint64(27))) * _SECOND
    return values ^ (values >> np.uint64(31))


def combine_hashes(arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine unsigned integer arrays into an element-wise, order-sensitive hash."""
    first, *rest = arrays
    combined = first.astype(np.uint64)
    for array in rest:
        combined *= _GOLDEN
        combined += array
    return mix64(combined)


def ngram_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Return one hash for each n-gram of `size` words."""
    num_ngrams = max(len(word_hashes) - size + 1, 0)
    return combine_hashes(
        word_hashes[offset : offset + num_ngrams] for offset in range(size)
    )
