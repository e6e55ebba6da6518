"""The star schema's three dimensions. As for the fact table, `within` lists keys that separate independent datasets."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedmart.functions.calendar import (
    CALENDAR_ATTRIBUTES,
    explode_periods,
    month_numbers_for_years,
)
from deedmart.models.rules import FLAT, HOUSE
from deedmart.models.staging import drop_null_keys

# Commune dimension columns, in order, as SQL expressions over the per-commune aggregates.
COMMUNE_ATTRIBUTES = {
    "commune_key": "code_commune",
    "code_commune": "code_commune",
    "nom_commune": "nom_commune",
    "code_departement": "code_departement",
    "premiere_mutation": "premiere_mutation",
    "derniere_mutation": "derniere_mutation",
    "nb_lignes_source": "nb_lignes_source",
    "nb_anciennes_communes": "nb_anciennes_communes",
    "issue_de_fusion": "nb_anciennes_communes > 0",
}

# Property type dimension columns, in order, as SQL expressions over `type_bien_key`.
TYPE_ATTRIBUTES = {
    "type_bien_key": "type_bien_key",
    "libelle": "type_bien_key",
    "ordre_affichage": f"CASE type_bien_key WHEN '{HOUSE}' THEN 1 WHEN '{FLAT}' THEN 2 ELSE 99 END",
}


def select_dimension_attributes(
    df: DataFrame, attributes: dict[str, str], within: Sequence[str] = ()
) -> DataFrame:
    """Select a dimension's `attributes` from `df`, followed by the `within` columns."""
    return df.selectExpr(
        *[f"{expr} AS {name}" for name, expr in attributes.items()], *within
    )


def former_code() -> Column:
    """Return a line's pre-merger commune code, treating an empty string as null."""
    return F.expr("nullif(ancien_code_commune, '') AS former_code")


def build_commune_dimension(lines: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build one row per commune in the staged lines, with activity statistics and a merger flag.

    If a commune has several names or departments, the minimum is used so that rebuilds are deterministic.
    """
    # min() on strings forces a sort aggregate. Hash pre-aggregation on the labels leaves few rows per commune to sort.
    pre_aggregated = (
        drop_null_keys(lines, "code_commune")
        .groupBy(
            *within, "code_commune", "nom_commune", "code_departement", former_code()
        )
        .agg(
            F.expr("min(date_mutation) AS first"),
            F.expr("max(date_mutation) AS last"),
            F.expr("count(*) AS n"),
        )
    )
    commune_stats = pre_aggregated.groupBy(*within, "code_commune").agg(
        F.expr("min(nom_commune) AS nom_commune"),
        F.expr("min(code_departement) AS code_departement"),
        F.expr("min(first) AS premiere_mutation"),
        F.expr("max(last) AS derniere_mutation"),
        F.expr("sum(n) AS nb_lignes_source"),
        F.expr("count(DISTINCT former_code) AS nb_anciennes_communes"),
    )
    return select_dimension_attributes(commune_stats, COMMUNE_ATTRIBUTES, within)


def get_calendar_years(sales: DataFrame) -> range:
    """Return the range of calendar years that the sales span, or an empty range if no sale has a date."""
    first_year, last_year = sales.selectExpr(
        "year(min(date_key))", "year(max(date_key))"
    ).first()
    return range(0) if first_year is None else range(first_year, last_year + 1)


def each_period(
    series: DataFrame, years: range, attribute: str, months: int = 1
) -> DataFrame:
    """Explode each row to one row per period of `months` in `years`, labeled with the given calendar `attribute`."""
    return (
        series.withColumn(
            "month", explode_periods(month_numbers_for_years(years)[::months])
        )
        .withColumn(
            "date_key", F.expr("make_date(int(month div 12), month % 12 + 1, 1)")
        )
        .select(
            *series.columns, F.expr(CALENDAR_ATTRIBUTES[attribute]).alias(attribute)
        )
    )


def build_date_spine(fact: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Generate one `date_key` row per day of the full calendar years that the sales span."""
    year_ranges = fact.groupBy(*within).agg(
        F.expr("sequence(year(min(date_key)), year(max(date_key))) AS years")
    )
    return year_ranges.selectExpr(*within, "explode(years) AS year").selectExpr(
        *within,
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS date_key",
    )


def date_dimension(fact: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build a date dimension without gaps, so that time comparisons work across periods with no sales."""
    return select_dimension_attributes(
        build_date_spine(fact, within), CALENDAR_ATTRIBUTES, within
    )


def type_dimension(fact: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build one row per property type in the fact table, with its display order."""
    types = (
        drop_null_keys(fact, "type_bien_key")
        .select(*within, "type_bien_key")
        .distinct()
    )
    return select_dimension_attributes(types, TYPE_ATTRIBUTES, within)
