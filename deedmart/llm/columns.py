"""Column expressions shared by several operators. All run in the JVM."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    from_json,
    lit,
    make_valid_utf8,
    regexp_count,
    transform,
    when,
)

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MIN_LONG = -(2**63)


def text_or_empty(column: str = "text") -> Column:
    """Replace nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit(""))).alias(column)


def word_count(column: str = "text") -> Column:
    return coalesce(regexp_count(column, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row, however often `body` uses it inside lambda functions."""
    return transform(array(value), lambda bound: body(bound))[0]


def long_array(values: Iterable[int]) -> Column:
    """Build a constant bigint array with one JVM call instead of one per element."""
    return from_json(lit(f"[{','.join(map(str, values))}]"), "array<bigint>")


def bisect_by_predicate(predicate: Callable[[Column], Column], length: int) -> Column:
    """Count the indices below `length` that satisfy `predicate` using binary search. They must form a prefix.

    `predicate` may also be evaluated on out-of-range indices, where it must return null or false.
    """
    if length == 0:
        return lit(0)
    steps = array(*[lit(2**power) for power in reversed(range(length.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: acc + when(predicate(acc + step - 1), step).otherwise(0),
    )
