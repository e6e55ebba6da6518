"""Document fingerprinting with closed syncmers, using only built-in DataFrame functions.

A k-mer (k consecutive symbols) is a closed syncmer if its smallest s-mer is its first or its last.
Unlike minimizers, syncmers are context-independent: a passage yields the same anchors wherever it appears,
and an edit affects only the anchors that overlap it. Any k - s consecutive k-mers include at least one.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_repeat,
    coalesce,
    concat,
    get,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from deedmart.llm.columns import bind_once

# Tokenize by word, but split scripts written without spaces into characters and very long words into chunks.
_UNSPACED_SCRIPT_RANGES = r"฀-໿぀-ヿ㐀-鿿"
WORD_SYMBOLS = (
    rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}]{{1,32}}|[{_UNSPACED_SCRIPT_RANGES}]"
)
CHARACTER_SYMBOLS = r"(?s)."


@dataclass(frozen=True)
class Syncmers:
    """Selects k-mers as anchors based on their s-mers, sampling about 2 / (k - s + 1) of all k-mers."""

    k: int = 6
    s: int = 2
    symbols: str = WORD_SYMBOLS

    def __post_init__(self) -> None:
        if not 0 < self.s < self.k:
            raise ValueError("s must be positive and less than k")

    def fingerprint(self, text: Column) -> Column:
        """Return the anchors of the full text as an ordered array of (`position`, `hash`).

        `position` is the zero-based index of the anchor's last symbol. The text is padded with empty symbols at
        both ends so that every symbol is covered by an anchor, even in short texts. Null text or text with no
        symbols yields no anchors. The result depends only on the text, so equal texts have equal fingerprints.
        """
        padding = array_repeat(lit(""), self.k - 1)
        symbols = regexp_extract_all(coalesce(text, lit("")), lit(self.symbols), 0)
        return bind_once(concat(padding, symbols, padding), self._anchors)

    def _anchors(self, padded: Column) -> Column:
        length = F.size(padded)

        def hash_ngram(start: Column, size: int) -> Column:
            return xxhash64(*[get(padded, start + offset) for offset in range(size)])

        def find_syncmer_starts(hashes: Column) -> Column:
            def is_closed_syncmer(start: Column) -> Column:
                first, *middle, last = (
                    get(hashes, start + offset) for offset in range(self.k - self.s + 1)
                )
                return least(first, last) <= least(first, last, *middle)

            return F.filter(sequence(lit(0), length - self.k), is_closed_syncmer)

        smer_hashes = transform(
            sequence(lit(0), length - self.s), lambda start: hash_ngram(start, self.s)
        )
        starts = when(
            length > 2 * (self.k - 1), bind_once(smer_hashes, find_syncmer_starts)
        ).otherwise(array())
        return transform(
            starts,
            lambda pos: struct(
                pos.alias("position"), hash_ngram(pos, self.k).alias("hash")
            ),
        )


def likeness(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1. Two empty fingerprints score 1.

    Anchors match if they have the same hash and the same distance from the previous anchor. A shared passage
    therefore matches at any position, but only where its anchor spacing is preserved.
    """

    def jaccard(pair: Column) -> Column:
        total_size = F.size(pair[0]) + F.size(pair[1])
        overlap = F.size(array_intersect(pair[0], pair[1]))
        return bind_once(
            overlap,
            lambda count: coalesce(try_divide(count, total_size - count), lit(1.0)),
        )

    return bind_once(
        array(
            bind_once(left, _anchors_with_positions),
            bind_once(right, _anchors_with_positions),
        ),
        jaccard,
    )


def _anchors_with_positions(anchors: Column) -> Column:
    def hash_with_gap(anchor: Column, index: Column) -> Column:
        return xxhash64(
            anchor["hash"], anchor["position"] - get(anchors, index - 1)["position"]
        )

    return array_distinct(transform(anchors, hash_with_gap))


def shared_positions(left: Column, right: Column) -> Column:
    """Return sorted (`left`, `right`) position pairs, one per distinct anchor shared by two fingerprints.

    For a repeated anchor, the last occurrence in `left` is paired with the first in `right`. A copied passage
    appears as consecutive pairs with a constant offset.
    """

    def tag_with_side(anchors: Column, side: int) -> Column:
        return transform(
            anchors,
            lambda x: struct(
                x["hash"].alias("hash"),
                lit(side).alias("side"),
                x["position"].alias("at"),
            ),
        )

    def find_matches(merged: Column) -> Column:
        def match_with_next(anchor: Column, index: Column) -> Column:
            next_anchor = get(merged, index + 1)
            is_match = (anchor["hash"] == next_anchor["hash"]) & (
                anchor["side"] < next_anchor["side"]
            )
            return when(
                is_match,
                struct(anchor["at"].alias("left"), next_anchor["at"].alias("right")),
            )

        return sort_array(array_compact(transform(merged, match_with_next)))

    return bind_once(
        sort_array(concat(tag_with_side(left, 0), tag_with_side(right, 1))),
        find_matches,
    )


def digest(fingerprint: Column) -> Column:
    """Hash a fingerprint to 32 hexadecimal digits for whole-document comparison."""
    halves = [lpad(F.hex(xxhash64(lit(seed), fingerprint)), 16, "0") for seed in (0, 1)]
    return lower(concat(*halves))
