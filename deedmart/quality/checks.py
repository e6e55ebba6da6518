"""Data quality checks. Each returns the failing rows, so an empty result means the check passed.

`within` lists additional key columns used to check independent datasets separately.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, expr, isnull

from deedmart.functions.money import (
    add_exact_sums,
    exact_difference,
    exact_sum,
    exact_value,
)
from deedmart.models.rules import DEFAULT_RULES, Rules
from deedmart.models.staging import drop_null_keys
from deedmart.operators.joins import join_lookup


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Return rows where `column` is null."""
    return df.filter(isnull(column))


def check_unique(df: DataFrame, column: str, within: Sequence[str] = ()) -> DataFrame:
    """Return duplicate non-null values of `column` with their `count`."""
    return (
        drop_null_keys(df, column).groupBy(*within, column).count().filter("count > 1")
    )


def check_relationship(
    child: DataFrame,
    foreign_key: str,
    parent: DataFrame,
    parent_key: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return rows of `child` whose non-null `foreign_key` has no matching `parent_key` in `parent`."""
    valid_keys = parent.selectExpr(*within, f"`{parent_key}` AS `{foreign_key}`")
    return join_lookup(
        drop_null_keys(child, foreign_key),
        valid_keys,
        [*within, foreign_key],
        "left_anti",
    )


def check_accepted_values(
    df: DataFrame, column: str, values: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return non-null values of `column` that are not in `values`, with their `count`."""
    return df.filter(~col(column).isin(*values)).groupBy(*within, column).count()


def check_bounds(sales: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return sales whose price per m² is null or out of bounds."""
    return sales.filter(is_out_of_bounds(rules))


def is_out_of_bounds(rules: Rules) -> Column:
    return isnull("prix_m2") | ~rules.has_plausible_unit_price()


def compare_totals(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the `once` and `repeated` exact sums per group and flag groups where `repeated` <= `once`."""
    totals = sales.groupBy(*keys).agg(
        add_exact_sums("once").alias("once"),
        add_exact_sums("repeated").alias("repeated"),
    )
    return totals.select(
        *keys,
        exact_value("once").alias("total_correct"),
        exact_value("repeated").alias("total_gonfle"),
        exact_difference("repeated", "once").alias("surestimation"),
    ).withColumn("failed", expr("surestimation <= 0"))


def check_deduplicated(
    lines: DataFrame, fact: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return one row if the sales' line-level price total does not exceed their total in the fact table.

    Real transfers repeat their price on each line, so equal totals suggest the fact table has regressed to line grain.
    """
    prices = lines.selectExpr(
        *within, "id_mutation", "valeur_fonciere AS on_line"
    ).unionByName(
        fact.selectExpr(
            *within, "id_mutation", "valeur_fonciere AS of_sale", "true AS is_sale"
        ),
        allowMissingColumns=True,
    )
    transfers = prices.groupBy(*within, "id_mutation").agg(
        exact_sum("of_sale", decimals=9).alias("once"),
        exact_sum("on_line", decimals=9).alias("repeated"),
        bool_or("is_sale").alias("is_sale"),
    )
    return (
        compare_totals(transfers.filter("is_sale"), within)
        .filter("failed")
        .drop("failed")
    )
