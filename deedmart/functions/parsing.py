"""Parsers for raw string columns. Each takes a column name and returns null for invalid values.

Spark's casts are too permissive ('12F' parses as 12, '2021-03' as a date), so each cast is guarded by a regex.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

NUMBER_PATTERN = (
    r"^ *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
DATE_PATTERN = (
    r"^ *+(?!0000)[0-9]{4}([-/])[0-9]{1,2}+\1[0-9]{1,2}+"
    r"(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])? *+\z"
)


@dataclass(frozen=True)
class ColumnParser:
    """Callable that maps a column name to a typed Column. `sql` returns the equivalent SQL string, for views."""

    sql: Callable[[str], str]

    def __call__(self, column: str) -> Column:
        return expr(self.sql(column))


def _parse_finite_number(text_expr: str) -> str:
    value = f"try_cast({text_expr} AS double)"
    return f"CASE WHEN {text_expr} RLIKE r'{NUMBER_PATTERN}' AND abs({value}) < double('inf') THEN {value} END"


@ColumnParser
def parse_number(column: str) -> str:
    """Parse a finite number with an optional sign, decimal point and exponent."""
    return _parse_finite_number(f"`{column}`")


@ColumnParser
def parse_price(column: str) -> str:
    """Parse a number with either a point or a comma as the decimal separator."""
    return _parse_finite_number(f"replace(`{column}`, ',', '.')")


@ColumnParser
def parse_integer(column: str) -> str:
    """Parse a number and round it half away from zero; null if it overflows a 32-bit integer."""
    return f"try_cast(round({parse_number.sql(column)}) AS int)"


@ColumnParser
def parse_date(column: str) -> str:
    """Parse a valid year-first date separated by dashes or slashes, discarding any time component."""
    date_expr = f"try_cast(replace(`{column}`, '/', '-') AS date)"
    return f"CASE WHEN `{column}` RLIKE r'{DATE_PATTERN}' THEN {date_expr} END"
