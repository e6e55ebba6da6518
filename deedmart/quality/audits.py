"""Audits of records silently dropped by the cleaning rules and of source data that violates model assumptions."""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    element_at,
    expr,
    isnull,
    lit,
    translate,
    trim,
    when,
)

from deedmart.functions.money import exact_sum
from deedmart.models.fact import (
    aggregate_dwellings,
    aggregate_transfers,
    is_single_dwelling_sale,
    filter_dwellings,
    build_fact_rows,
    with_unit_price,
)
from deedmart.models.rules import DEFAULT_RULES, Rules
from deedmart.models.star import Star, with_attributes
from deedmart.operators.joins import join_lookup
from deedmart.quality.checks import (
    check_accepted_values,
    check_bounds,
    check_relationship,
    compare_totals,
)
from deedmart.storage.scratch import checkpointed

# Columns that should be constant within a transfer, keyed by the alias of their distinct count.
_TRANSFER_LEVEL_COLUMNS = {
    "price_count": "valeur_fonciere",
    "date_count": "date_mutation",
    "nature_count": "nature_mutation",
    "commune_count": "code_commune",
}


def control_figures(star: Star) -> DataFrame:
    """Return one row of control totals, including overstatement from repeated prices and the merged commune count."""
    transfers = star.lines.groupBy("id_mutation").agg(
        count("*").alias("lines"), F.sum("valeur_fonciere").alias("repeated")
    )
    sales = star.fact.selectExpr("id_mutation", "valeur_fonciere", "true AS is_sale")
    totals = transfers.join(sales, "id_mutation", "full").selectExpr(
        "coalesce(sum(lines), 0) AS staged_lines",
        "count(is_sale) AS sale_count",
        "sum(repeated) FILTER (WHERE is_sale) AS naive_total",
        "sum(valeur_fonciere) AS correct_total",
    )
    return totals.select(
        "*",
        expr("(try_divide(naive_total, correct_total) - 1) * 100 AS overstatement_pct"),
        star.communes.agg(count_if("issue_de_fusion"))
        .scalar()
        .alias("merged_communes"),
    )


def deduplication_check(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compare deduplicated and line-level sale totals per commune and year. Both are exact to the cent."""
    rules.require_single_dwelling()
    group_keys = ["commune_key", "annee"]
    transfers = aggregate_transfers(
        lines,
        rules,
        once=exact_sum("if(is_dwelling, valeur_fonciere, NULL)"),
        repeated=exact_sum("valeur_fonciere"),
    )
    return compare_totals(
        with_attributes(
            build_fact_rows(transfers, rules, carry=["once", "repeated"]), group_keys
        ),
        group_keys,
    )


def _classify_transfers(
    lines: DataFrame, rules: Rules, **aggregations: Column
) -> DataFrame:
    """Return each transfer with its cleaning `outcome` and `step`, the outcome's position in the rule order."""
    outcomes = {
        "no_dwelling": col("dwelling_typed") == 0,
        "area": col("nb_locaux_batis") == 0,
        "several_dwellings": col("nb_locaux_batis") > rules.max_dwellings,
        "nature": ~rules.has_market_nature().eqNullSafe(True),
        "price": expr("coalesce(valeur_fonciere, 0) <= 0"),
        "too_cheap": col("prix_m2") < rules.prix_m2_min,
        "too_dear": ~rules.has_plausible_unit_price().eqNullSafe(True),
        "retained": lit(True),
    }
    transfers = aggregate_transfers(
        lines, rules, dwelling_typed=count_if(rules.has_dwelling_type()), **aggregations
    )
    return (
        with_unit_price(transfers)
        .withColumn(
            "step",
            coalesce(
                *[when(cond, step) for step, cond in enumerate(outcomes.values(), 1)]
            ),
        )
        .withColumn("outcome", element_at(lit(list(outcomes)), col("step")))
    )


def exclusion_reasons(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Label each transfer with the first rule that excludes it from the fact table, or 'retained'."""
    transfers = _classify_transfers(lines, rules, line_count=count("*"))
    return transfers.selectExpr(
        "id_mutation", "line_count", "nb_locaux_batis AS dwelling_lines", "outcome"
    )


def cleaning_funnel(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the transfers reaching each cleaning rule per year, with the count and value of those it excludes."""
    transfers = _classify_transfers(
        lines,
        rules,
        annee=expr("bigint(year(min(date_mutation)))"),
        price=F.max("valeur_fonciere"),
    )
    steps = transfers.groupBy("annee", "step", "outcome").agg(
        count("*").alias("transfer_count"),
        expr("sum(greatest(price, 0d)) AS total_price"),
    )
    reached = F.sum("transfer_count").over(
        Window.partitionBy("annee").orderBy(desc("step"))
    )
    return steps.withColumns(
        {"reached": reached, "share_of_reached": col("transfer_count") / reached}
    )


def repeated_dwelling_ids(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return transfers with multiple dwelling lines. Those with one distinct dwelling are excluded by duplication."""
    return (
        filter_dwellings(lines, rules)
        .groupBy(*lines.columns)
        .count()
        .groupBy("id_mutation", "type_local", "surface_reelle_bati", "nombre_pieces")
        .agg(F.sum("count").alias("lines"), count("*").alias("variants"))
        .groupBy("id_mutation")
        .agg(
            F.sum("lines").alias("occurrences"),
            F.sum("variants").alias("distinct_lines"),
            count("*").alias("distinct_dwellings"),
        )
        .filter("occurrences > 1")
    )


def conflicting_transfers(lines: DataFrame) -> DataFrame:
    """Return transfers whose lines have conflicting prices, dates, natures or communes.

    A cheap min/max comparison finds the conflicts first, so the four distinct counts run only on their lines.
    """
    conflict_sql = " OR ".join(
        f"min({column}) < max({column})" for column in _TRANSFER_LEVEL_COLUMNS.values()
    )
    conflicts = (
        lines.groupBy("id_mutation")
        .agg(expr(conflict_sql).alias("conflict"))
        .filter("conflict")
    )
    return (
        join_lookup(lines, checkpointed(conflicts), ["id_mutation"], "left_semi")
        .groupBy("id_mutation")
        .agg(
            count("*").alias("line_count"),
            *[
                count_distinct(column).alias(name)
                for name, column in _TRANSFER_LEVEL_COLUMNS.items()
            ],
            F.min("valeur_fonciere").alias("lowest_price"),
            F.max("valeur_fonciere").alias("highest_price"),
        )
    )


def unknown_commune_sales(fact: DataFrame, register: DataFrame) -> DataFrame:
    """Return sales whose commune code is not in the official register."""
    orphans = check_relationship(fact, "commune_key", register, "code_commune")
    return orphans.select("id_mutation", "commune_key", "date_key", "valeur_fonciere")


def unexpected_labels(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return rejected property types and natures. A `near_miss` is valid except for case or surrounding spaces."""

    def normalize(label: Column) -> Column:
        return translate(trim(label), string.ascii_uppercase, string.ascii_lowercase)

    def count_rejected(column: str, values: tuple[str, ...]) -> DataFrame:
        return (
            check_accepted_values(lines, column, values, within=["id_mutation"])
            .groupBy(lit(column).alias("column_name"), col(column).alias("label"))
            .agg(F.sum("count").alias("line_count"), count("*").alias("transfer_count"))
            .withColumn(
                "near_miss",
                normalize(col("label")).isin(
                    *[normalize(lit(value)) for value in values]
                ),
            )
        )

    return count_rejected("type_local", rules.dwelling_types).union(
        count_rejected("nature_mutation", rules.natures)
    )


def unit_price_outliers(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return single-dwelling market sales excluded from the fact table for a null or out-of-bounds unit price."""
    candidates = with_unit_price(
        aggregate_dwellings(lines, rules).filter(is_single_dwelling_sale(rules))
    )
    reason = (
        when(isnull("prix_m2"), "missing")
        .when(col("prix_m2") < rules.prix_m2_min, "low")
        .otherwise("high")
    )
    return check_bounds(candidates, rules).select(
        "id_mutation",
        "code_commune",
        "valeur_fonciere",
        "surface_bati",
        "prix_m2",
        reason.alias("problem"),
    )
