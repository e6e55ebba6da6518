"""Collinear chaining and alignment of seed matches between two texts. Positions are word offsets."""

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

# Chaining penalty per word skipped in either text. Each matched word scores 1.
GAP_COST = 0.1
# Alignments score 1 per word pair, minus EDIT_COST per edit. Extension stops MAX_DROP below the best score (X-drop).
EDIT_COST = 3
MAX_DROP = 20

_NOT_TRUNCATED = (False, False)


class Match(NamedTuple):
    """An exact match of `length` words, starting at `at` in the text and `source_at` in the source."""

    at: int
    source_at: int
    length: int

    @property
    def end(self) -> int:
        return self.at + self.length

    @property
    def source_end(self) -> int:
        return self.source_at + self.length


class Alignment(NamedTuple):
    """An alignment of the text range [`start`, `stop`) to a source range, with `edits` word-level edits."""

    start: int
    stop: int
    source_start: int
    source_stop: int
    edits: int


class ExcerptTooShort(Exception):
    """Raised when an alignment reaches a truncated edge of an excerpt."""


class PrefixMaxTree:
    """A 1-indexed Fenwick tree for prefix-maximum queries over (score, item) entries."""

    def __init__(self, size: int):
        self._nodes = [(-math.inf, -1)] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        while position < len(self._nodes):
            self._nodes[position] = max(self._nodes[position], entry)
            position += position & -position

    def best_up_to(self, position: int) -> tuple[float, int]:
        best = self._nodes[0]
        while position:
            best = max(best, self._nodes[position])
            position &= position - 1
        return best


def chain_matches(matches: Sequence[Match]) -> Iterator[list[Match]]:
    """Partition matches into collinear chains in O(n log n), yielding the highest-scoring chain first.

    The gap cost separates into one term per endpoint, so a sweep over the text only needs to query the tree for
    the best predecessor that has already ended in both the text and the source.
    """
    matches = sorted(matches)
    source_ends = sorted({match.source_end for match in matches})
    pending = sorted(range(len(matches)), key=lambda index: -matches[index].end)
    tree = PrefixMaxTree(len(source_ends))
    scores = []
    predecessors = []
    for match in matches:
        while matches[pending[-1]].end <= match.at:
            candidate = matches[index := pending.pop()]
            adjusted_score = scores[index] + GAP_COST * (
                candidate.end + candidate.source_end
            )
            tree.offer(
                bisect_right(source_ends, candidate.source_end), (adjusted_score, index)
            )
        adjusted_score, index = tree.best_up_to(
            bisect_right(source_ends, match.source_at)
        )
        prefix_score = adjusted_score - GAP_COST * (match.at + match.source_at)
        scores.append(match.length + max(prefix_score, 0))
        predecessors.append(index if prefix_score > 0 else None)

    unused = set(range(len(matches)))
    for index in sorted(unused, key=lambda i: -scores[i]):
        chain = []
        while index in unused:
            unused.remove(index)
            chain.append(matches[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]


def align_chain(
    chain: Sequence[Match],
    text: Sequence[int],
    source: Sequence[int],
    more_before: tuple[bool, bool] = _NOT_TRUNCATED,
    more_after: tuple[bool, bool] = _NOT_TRUNCATED,
    edit_cost: float = EDIT_COST,
) -> Iterator[Alignment]:
    """Align the gaps in a chain and extend both ends, splitting the chain at any gap that cannot be aligned.

    `more_before` and `more_after` are (text, source) flags indicating whether each input is truncated on that side.
    Raises `ExcerptTooShort` if an extension reaches a truncated edge.
    """
    extend = partial(_extend_alignment, edit_cost=edit_cost)

    def start_alignment(
        match: Match,
        min_pos: int,
        source_min_pos: int,
        more: tuple[bool, bool] = _NOT_TRUNCATED,
    ) -> tuple[int, int, int]:
        backward, _ = extend(
            text[min_pos : match.at][::-1],
            source[source_min_pos : match.source_at][::-1],
            more,
        )
        return (
            match.at - backward.words,
            match.source_at - backward.source_words,
            backward.edits,
        )

    def finish_alignment(match: Match, forward: _Extension) -> Alignment:
        stop = match.end + forward.words
        source_stop = match.source_end + forward.source_words
        return Alignment(start, stop, source_start, source_stop, edits + forward.edits)

    start, source_start, edits = start_alignment(chain[0], 0, 0, more_before)
    for match, next_match in pairwise(chain):
        forward, gap_edits = extend(
            text[match.end : next_match.at],
            source[match.source_end : next_match.source_at],
        )
        if gap_edits is None:
            yield finish_alignment(match, forward)
            start, source_start, edits = start_alignment(
                next_match, match.end, match.source_end
            )
        else:
            edits += gap_edits
    yield finish_alignment(
        chain[-1],
        extend(text[chain[-1].end :], source[chain[-1].source_end :], more_after)[0],
    )


class _Extension(NamedTuple):
    score: float
    words: int
    source_words: int
    edits: int


def _extend_alignment(
    text: Sequence[int],
    source: Sequence[int],
    more: tuple[bool, bool] = _NOT_TRUNCATED,
    *,
    edit_cost: float,
) -> tuple[_Extension, int | None]:
    """Return the best prefix alignment and the full edit distance (None if X-drop ends the search early).

    For each successive edit count, the wavefront holds the furthest text position reachable on each diagonal.
    """
    best = _Extension(0, 0, 0, 0)
    wavefront = {0: 0}
    edits = 0
    while wavefront:
        next_wavefront: dict[int, int] = {}
        for diagonal, pos in wavefront.items():
            source_pos = pos - diagonal
            while (
                pos < len(text)
                and source_pos < len(source)
                and text[pos] == source[source_pos]
            ):
                pos, source_pos = pos + 1, source_pos + 1
            if (more[0] and pos == len(text)) or (
                more[1] and source_pos == len(source)
            ):
                raise ExcerptTooShort
            score = (pos + source_pos) / 2 - edit_cost * edits
            if score > best.score:
                best = _Extension(score, pos, source_pos, edits)
            if pos == len(text) and source_pos == len(source):
                return best, edits
            if score - edit_cost >= best.score - MAX_DROP:
                for step, source_step in ((1, 1), (1, 0), (0, 1)):
                    if pos + step <= len(text) and source_pos + source_step <= len(
                        source
                    ):
                        next_diagonal = diagonal + step - source_step
                        next_wavefront[next_diagonal] = max(
                            next_wavefront.get(next_diagonal, 0), pos + step
                        )
        wavefront, edits = next_wavefront, edits + 1
    return best, None
