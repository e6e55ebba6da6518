"""Test number, date and CSV record parsing, and exact price arithmetic."""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from deedmart.functions.csv_text import split_record, unquote
from deedmart.functions.money import exact_difference, exact_sum, exact_value
from deedmart.functions.parsing import (
    parse_date,
    parse_integer,
    parse_number,
    parse_price,
)
from deedmart.session import create_local_dataframe
from tests.builders import collect_as_dict

DAY = date(2021, 3, 5)


def parse_texts(spark, texts, parse):
    df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
    return collect_as_dict(df.withColumn("value", parse("text")), "text", "value")


def split(column):
    return expr(f"transform({split_record(column)}, field -> {unquote('field')})")


@pytest.mark.parametrize(
    ("parse", "expected"),
    [
        (
            parse_number,
            {
                "12": 12,
                " -1.5 ": -1.5,
                "+.5": 0.5,
                "5.": 5,
                "1.2E+03": 1200,
                "1e-999": 0,
            },
        ),
        (parse_price, {"1000,50": 1000.5, "1000.50": 1000.5}),
        (
            parse_integer,
            {
                "3.0": 3,
                "2.5": 3,
                "-2.5": -3,
                "0.49999999999999994": 0,
                "2147483647.4": 2**31 - 1,
            },
        ),
        (
            parse_date,
            dict.fromkeys(
                [
                    "2021-03-05",
                    "2021/3/5",
                    " 2021-03-05T23:59:59 ",
                    "2021-3-05 00:00:00",
                ],
                DAY,
            ),
        ),
        (parse_date, {"0001-01-01": date.min, "2024-02-29": date(2024, 2, 29)}),
        (
            split,
            {
                "": [""],
                "a,, b ": ["a", "", " b "],
                '"a,""b""",""': ['a,"b"', ""],
                'a""b,c\\': ['a""b', "c\\"],
            },
        ),
        (split, {'"' + 'x""' * 50_000 + '",y': ['x"' * 50_000, "y"]}),
    ],
)
def test_parses_valid_text(spark, parse, expected):
    assert parse_texts(spark, expected, parse) == expected


# The inputs below are intentionally malformed.
@pytest.mark.parametrize(
    ("parse", "texts"),
    [
        (
            parse_number,
            [None, "", ".", "12F", "12d", "0x1p3", "1,5", "185 000", "1\n", "٣"],
        ),
        (parse_number, ["NaN", "Infinity", "1e999"]),
        (parse_price, ["1,000,50", "n/a", "100 €"]),
        (parse_integer, ["T3", "2147483647.5", "-2147483648.5", "1e300"]),
        (
            parse_date,
            [
                "2021",
                "2021-03",
                "05/03/2021",
                "2021-03/05",
                "2023-02-29",
                "0000-01-01",
                "12021-03-05",
            ],
        ),
        (
            parse_date,
            [
                "2021-03-05 junk",
                "2021-03-05 24:00:00",
                "2021-03-05T10:00",
                "\t2021-03-05",
            ],
        ),
        (split, ['"open', '"a"b', '"a"b"', 'x,"a" ,y']),
    ],
)
def test_invalid_text_parses_to_null(spark, parse, texts):
    assert parse_texts(spark, texts, parse) == dict.fromkeys(texts)


def test_exact_sums_avoid_floating_point_error_and_handle_extreme_prices(spark):
    df = create_local_dataframe(
        spark, [(0.1, 0.3, 1e300), (0.2, None, 5.0)], "a double, b double, c double"
    )
    sums_df = df.agg(*[exact_sum(name).alias(name) for name in "abc"])
    assert tuple(
        sums_df.select(
            exact_difference("a", "b"), exact_value("a"), exact_value("c")
        ).first()
    ) == (0, 0.3, 1e300)
