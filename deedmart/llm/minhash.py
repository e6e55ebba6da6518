"""b-bit MinHash signatures and their index keys for multi-index Hamming search.

A signature is split into m chunks. By the pigeonhole principle, two signatures that differ in fewer than m * (e + 1)
positions have a chunk that differs in at most e. Each chunk is therefore indexed once per combination of e omitted
positions, which guarantees that any two such signatures share a key.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa

from deedmart.llm.words import (
    combine_hashes,
    ngram_hashes,
    lengths_to_offsets,
    split_words,
)

# The high bits of a key hold its probe index, so keys sort by probe.
PROBE_SHIFT = 51


@dataclass(frozen=True)
class MinHashScheme:
    """MinHash parameters and operations for near-duplicate detection.

    Texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least
    `percent`%. By default, signatures have 160 16-bit values and are searched up to a Hamming distance of 63. The
    false negative rate is 1 in 50,000 at exactly 75% similarity and 1 in 100 million at 80%.
    """

    shingle_words: int = 5
    percent: int = 75
    bits: int = 16
    chunks: int = 32
    chunk_length: int = 5
    chunk_errors: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.bits <= 16 and 0 <= self.chunk_errors < self.chunk_length):
            raise ValueError(
                "bits must be from 1 to 16, and chunk_errors less than chunk_length"
            )
        if len(self.probes()) > 2 ** (63 - PROBE_SHIFT):
            raise ValueError("These chunks and errors need too many keys per document")

    @property
    def length(self) -> int:
        return self.chunks * self.chunk_length

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance at which two signatures are guaranteed to share a key."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def probes(self) -> np.ndarray:
        """Return the signature positions hashed into each index key, one row per probe."""
        patterns = np.array(
            list(
                combinations(
                    range(self.chunk_length), self.chunk_length - self.chunk_errors
                )
            )
        )
        return np.concatenate(
            [patterns + start for start in range(0, self.length, self.chunk_length)]
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        A text shorter than `shingle_words` yields a single shingle, or an empty set if it has no words.
        """
        words = split_words(texts)
        hashes = words.hashes()
        shingles = ngram_hashes(hashes, self.shingle_words)
        sets = []
        for start, stop in pairwise(words.offsets.tolist()):
            if stop - start >= self.shingle_words:
                doc_shingles = np.sort(shingles[start : stop - self.shingle_words + 1])
                sets.append(
                    doc_shingles[np.append(True, doc_shingles[1:] != doc_shingles[:-1])]
                )
            else:
                sets.append(ngram_hashes(hashes[start:stop], max(stop - start, 1)))
        return sets

    def signatures(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature per set: the low bits of its minimum under each permutation, or zeros if empty."""
        sizes = np.array([len(shingles) for shingles in sets])
        # Multiplying by an odd number permutes the odd numbers, and unlike zero, none of them is a fixed point.
        shingles = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
        starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
        multipliers = np.random.default_rng(self.seed).integers(
            2**32, size=self.length, dtype=np.uint32
        ) | np.uint32(1)
        min_hashes = np.array(
            [
                np.minimum.reduceat(shingles * multiplier, starts)
                for multiplier in multipliers
            ]
        )
        signatures = np.zeros((len(sets), self.length), np.uint16)
        signatures[sizes > 0] = min_hashes.T >> np.uint32(1) & np.uint32(
            2**self.bits - 1
        )
        return signatures

    def as_matrix(self, signatures: pa.Array) -> np.ndarray:
        """Deserialize binary signatures into a matrix with one signature per row."""
        return np.frombuffer(
            b"".join(signatures.to_numpy(zero_copy_only=False)), np.uint16
        ).reshape(-1, self.length)

    def keys(self, signatures: np.ndarray) -> np.ndarray:
        """Compute the index keys of each signature, one per probe."""
        probes = self.probes()
        hashes = combine_hashes(
            signatures[:, positions] for positions in probes.T
        ) >> np.uint64(64 - PROBE_SHIFT)
        return hashes.astype(np.int64) | np.arange(len(probes)) << PROBE_SHIFT
