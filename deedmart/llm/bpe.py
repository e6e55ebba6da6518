"""Byte-pair encoding (BPE) and decoding with forced-boundary splitting.

If two symbols are never adjacent in any vocabulary token, no merge can join them. It is therefore safe to split
between such pairs and encode the fragments independently: concatenating their ids gives exactly the ids of the
unsplit input. A word's last byte has its own end-of-word symbol, so word ends are forced boundaries too.
"""

import json
import os
import re
import struct
from collections.abc import Callable, Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)
from tokenizers import Tokenizer

from deedmart.llm.columns import text_or_empty
from deedmart.llm.documents import quoted_columns
from deedmart.llm.memory import releasing_memory
from deedmart.llm.words import lengths_to_offsets, rebatch_by_size

# Memory limit for an encoder's word cache, and the Python overhead per cache entry.
CACHE_BYTES = 96 << 20
ENTRY_BYTES = 128
TEXTS_PER_BATCH = 256

# Marks a symbol removed by a merge. Also serves as the sentinel at both ends of a fragment.
_TOMBSTONE = -1
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Characters up to this code point are Latin, never compose, and have the same category in all Unicode versions in use.
_LAST_LATIN_CHAR = "ɏ"


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def _byte_alphabet() -> list[str]:
    """Return the byte-to-character table. Printable bytes map to themselves, the rest to code points from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in printable else next(substitutes)) for byte in range(256)
    ]


class _GenerationalCache(dict):
    """A memoization cache with two generations of `max_bytes` / 2. Entries unused for a full generation are evicted."""

    def __init__(self, function: Callable[..., bytes], max_bytes: int):
        self._function, self._older = function, {}
        self._room = self._half = max_bytes // 2

    def __missing__(self, key: str | bytes) -> bytes:
        result = self._older.pop(key, None)
        if result is None:
            result = self._function(key)
        if self._room <= 0:
            self._older.clear()
            self._older, self._room = self.copy(), self._half
            self.clear()
        self._room -= ENTRY_BYTES + len(key) + len(result)
        self[key] = result
        return result


class WordBpe:
    """A lowercasing byte-level BPE vocabulary with end-of-word suffixes, loaded from a `tokenizers` JSON file."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        model = config["model"]
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix")
        if (
            not suffix
            or config["decoder"]
            or (config["normalizer"] or {}).get("normalizers") != _NORMALIZERS
        ):
            raise ValueError(
                f"{path} is not a lower-casing BPE tokenizer with word ends"
            )

        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        word_splitter = config["pre_tokenizer"]["pretokenizers"][0]
        self._word_pattern = regex.compile(word_splitter["pattern"]["Regex"])
        overrides = {
            "added_tokens": [],
            "pre_tokenizer": word_splitter,
            "model": {**model, "vocab": {}, "merges": []},
        }
        self._front_end = Tokenizer.from_str(json.dumps(config | overrides))

        self._inner, self._final = (
            [vocab[char + ending] for char in _byte_alphabet()]
            for ending in ("", suffix)
        )
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        # Merge ranks indexed by left id, then right id. The last entry is reserved for `_TOMBSTONE` and stays empty.
        self._ranks = [{} for _ in range(max(vocab.values()) + 2)]
        for rank, (left, right) in enumerate(merges):
            self._ranks[vocab[left]][vocab[right]] = rank
        self._merged = [vocab[left + right] for left, right in merges]
        self._joinable = set()
        for token in vocab:
            *chars, last = token.removesuffix(suffix)
            symbols = [*chars, last + suffix if token.endswith(suffix) else last]
            self._joinable.update(pairwise(vocab[symbol] for symbol in symbols))
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self.tokens = [
            id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)
        ]

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "encoder"}

    def fragments(self, word: str) -> list[list[int]]:
        """Split a word's symbols at every adjacent pair that does not occur in any token."""
        *prefix, last = word.encode()
        symbols = [*map(self._inner.__getitem__, prefix), self._final[last]]
        if self._joinable.issuperset(pairwise(symbols)):
            return [symbols]
        boundaries = [
            pos
            for pos, pair in enumerate(pairwise(symbols), 1)
            if pair not in self._joinable
        ]
        return [
            symbols[start:stop]
            for start, stop in pairwise([0, *boundaries, len(symbols)])
        ]

    def merge(self, fragment: list[int]) -> list[int]:
        """Apply BPE merges, lowest rank first and leftmost on ties. Uses a heap to stay fast on long fragments."""
        ranks, length = self._ranks, len(fragment)
        symbols = [*fragment, _TOMBSTONE]
        prev_pos = list(range(-1, length))
        next_pos = list(range(1, length + 1))
        pairs = enumerate(pairwise(fragment))
        heap = [
            ranks[left][right] * length + pos
            for pos, (left, right) in pairs
            if right in ranks[left]
        ]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), length)
            removed_pos = next_pos[pos]
            if ranks[symbols[pos]].get(symbols[removed_pos]) != rank:
                continue
            symbols[pos] = merged = self._merged[rank]
            symbols[removed_pos] = _TOMBSTONE
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            if (rank := ranks[symbols[left]].get(merged)) is not None:
                heappush(heap, rank * length + left)
            if (rank := ranks[merged].get(symbols[right])) is not None:
                heappush(heap, rank * length + pos)
        return [symbol for symbol in symbols if symbol != _TOMBSTONE]

    @cached_property
    def encoder(self) -> Callable[[str], bytes]:
        """An encoder from `new_encoder`, cached for the lifetime of this vocabulary."""
        return self.new_encoder()

    def new_encoder(self, cache_bytes: int = CACHE_BYTES) -> Callable[[str], bytes]:
        """Create a function that encodes text as little-endian 32-bit token ids and caches recent words."""

        def encode_word(word: str) -> bytes:
            ids = []
            for fragment in self.fragments(word):
                ids += self.merge(fragment)
            return struct.pack(f"<{len(ids)}I", *ids)

        def encode_chunk(chunk: bytes) -> bytes:
            encoded, chunk_text = [], chunk.decode()
            for part in self._special_pattern.split(chunk_text):
                if part in self._special:
                    encoded.append(struct.pack("<I", self._special[part]))
                    continue
                for word in self._words(part):
                    # An a-z word encodes the same as a chunk containing only that word, so they share a cache entry.
                    key = (
                        word.encode()
                        if word.isascii()
                        and word.isalpha()
                        and not has_alpha_special_token
                        else word
                    )
                    encoded.append(
                        encode_word(word) if word == chunk_text else encode_cached(key)
                    )
            return b"".join(encoded)

        has_alpha_special_token = any(map(str.isalpha, self._special))
        encode_cached = _GenerationalCache(
            lambda key: (
                encode_chunk(key) if isinstance(key, bytes) else encode_word(key)
            ),
            cache_bytes,
        ).__getitem__
        return lambda text: b"".join(map(encode_cached, text.encode().split()))

    def _words(self, chunk: str) -> list[str]:
        """Normalize a chunk and split it into words. Non-Latin text needs the `tokenizers` library's Unicode tables."""
        if chunk.isascii() or max(chunk) <= _LAST_LATIN_CHAR:
            return self._word_pattern.findall(chunk.lower(), concurrent=False)
        normalized = self._front_end.normalizer.normalize_str(chunk)
        return [
            word
            for word, _ in self._front_end.pre_tokenizer.pre_tokenize_str(normalized)
        ]


def encode(
    docs: DataFrame, vocabulary: WordBpe, packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Replace `text` with its token `ids` and `n_tokens`. If `decoded` is set, also add the `decode` output.

    `ids` covers the full text and is an array or, if `packed`, binary little-endian unsigned 32-bit integers. Special
    tokens are not added, but any that appear literally in the text are mapped to their ids. Null or empty text yields
    no tokens. Existing columns with the output names are overwritten. No shuffle is performed, duplicate rows are
    preserved, and empty input yields empty output.
    """
    new_fields = (
        StructType()
        .add("ids", BinaryType() if packed else ArrayType(IntegerType()))
        .add("n_tokens", LongType())
    )
    if decoded:
        new_fields.add("decoded", StringType())
    # Workers retain broadcast values across tasks and even jobs, so each task creates its own encoder.
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @releasing_memory
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text = broadcast_vocab.value.new_encoder()
        id_to_token = pa.array([*broadcast_vocab.value.tokens, None], pa.string())
        for batch in rebatch_by_size(batches):
            encoded = [encode_text(text) for text in batch["text"].to_pylist()]
            lengths = [len(ids) // 4 for ids in encoded]
            id_lists = pa.ListArray.from_arrays(
                lengths_to_offsets(lengths), np.frombuffer(b"".join(encoded), "<i4")
            )
            columns = [pa.array(encoded) if packed else id_lists, pa.array(lengths)]
            columns += [_join_token_strings(id_lists, id_to_token)] if decoded else []
            yield pa.record_batch(
                [*batch.columns[:-1], *columns],
                [*batch.schema.names[:-1], *new_fields.names],
            )

    passthrough = docs.drop("text", *new_fields.names)
    inputs = docs.select(*quoted_columns(passthrough), text_or_empty())
    renamed = inputs.toDF(
        *[f"column_{index}" for index in range(len(passthrough.columns))], "text"
    )
    schema = StructType([*renamed.schema.fields[:-1], *new_fields])
    return renamed.mapInArrow(encode_batches, schema).toDF(
        *passthrough.columns, *new_fields.names
    )


def decode(ids: Column, vocabulary: WordBpe) -> Column:
    """Decode an array of ids to space-separated tokens, keeping special tokens and end-of-word suffixes.

    Null and unknown ids are skipped, and a null array decodes to an empty string.
    """
    tokens = vocabulary.tokens

    @arrow_udf("string")
    def decoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        id_to_token = pa.array([*tokens, None], pa.string())
        for id_lists in batches:
            starts = range(0, max(len(id_lists), 1), TEXTS_PER_BATCH)
            yield pa.concat_arrays(
                [
                    _join_token_strings(
                        id_lists.slice(start, TEXTS_PER_BATCH), id_to_token
                    )
                    for start in starts
                ]
            )

    return decoded(ids)


def _join_token_strings(id_lists: pa.ListArray, id_to_token: pa.Array) -> pa.Array:
    """Join the tokens of each id list with spaces. Out-of-range ids map to the trailing null in `id_to_token`."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    tokens = id_to_token.take(
        np.where((ids >= 0) & (ids < len(id_to_token)), ids, len(id_to_token) - 1)
    )
    offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    valid_prefix_counts = lengths_to_offsets(
        tokens.is_valid().to_numpy(zero_copy_only=False)
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(valid_prefix_counts[offsets], tokens.drop_null()), " "
    )
