"""Compute measures for many saved dashboard selections in one batch instead of one query per selection."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
    try_divide,
)

from deedmart.measures.base import BASE_MEASURES, measure_overlapping
from deedmart.measures.comparisons import BASE_YEAR, index_100, relative_change
from deedmart.models.dimensions import get_calendar_years
from deedmart.models.rules import HOUSE
from deedmart.models.star import Star
from deedmart.operators.joins import join_lookup
from deedmart.storage.scratch import checkpointed

# The columns that a selection can filter on, most selective first. Null means no filter.
FILTER_COLUMNS = (
    "code_commune",
    "code_departement",
    "mois",
    "nombre_pieces",
    "annee",
    "trimestre",
    "libelle",
)


def matching_sales(
    sales: DataFrame, selections: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join each sale, or pre-aggregated group of sales, to the `selections` whose `wanted` struct it satisfies.

    A selection's join key (`slot`, `anchor`) is the position and hash of its most selective filter, or a catch-all
    key if it has none. Each sale is exploded to one key per column plus the catch-all, so the full predicate is
    only evaluated on partial matches.
    """

    def hash_sql(column: str) -> str:
        return f"xxhash64(string({column}))"

    slot_cases = " ".join(
        f"WHEN wanted.{name} IS NOT NULL THEN {slot}"
        for slot, name in enumerate(columns)
    )
    filter_hashes = ", ".join(hash_sql(f"wanted.{name}") for name in columns)
    keyed_selections = selections.withColumn(
        "slot", expr(f"CASE {slot_cases} ELSE {len(columns)} END")
    )
    keyed_selections = keyed_selections.withColumn(
        "anchor", expr(f"array({filter_hashes}, 0L)[slot]")
    )
    keyed_sales = sales.selectExpr(
        "*",
        f"posexplode(array({', '.join(map(hash_sql, columns))}, 0L)) AS (slot, anchor)",
    )
    predicate = " AND ".join(
        f"(wanted.{name} IS NULL OR wanted.{name} = {name})" for name in columns
    )
    return join_lookup(keyed_sales, keyed_selections, ["slot", "anchor"]).filter(
        predicate
    )


def _compute_selection_measures(
    sales: DataFrame, selections: DataFrame, columns: Sequence[str], *measure_names: str
) -> DataFrame:
    """Add the named measures to each selection, or null if no sale matches. Duplicate selections are computed once."""
    selections = selections.withColumn("wanted", struct(*columns))
    distinct_filters = selections.select("wanted").distinct()
    filters_with_id = checkpointed(
        distinct_filters.withColumn("selection", monotonically_increasing_id())
    )
    match_selections = partial(
        matching_sales, selections=filters_with_id, columns=columns
    )
    measures = measure_overlapping(
        sales, columns, match_selections, ["selection"], *measure_names
    )
    return selections.join(filters_with_id, "wanted").join(
        measures, "selection", "left"
    )


def filtered_base_measures(star: Star, selections: DataFrame) -> DataFrame:
    """Compute the count, volume, three medians and reliable median for each selection."""
    sales = star.sales(*FILTER_COLUMNS, "valeur_fonciere", "surface_bati", "prix_m2")
    return _compute_selection_measures(
        sales, selections, FILTER_COLUMNS, *BASE_MEASURES
    ).select("filter_id", *BASE_MEASURES)


def filtered_comparison_measures(
    star: Star, selections: DataFrame, base_year: int = BASE_YEAR
) -> DataFrame:
    """Compute the prior-year price, year-over-year change, index, house share and territory gap for each selection.

    Each baseline is a selection with some filters overridden, so all are computed together.
    """
    overrides_by_role = {
        "current": {},
        "prior": {"annee": "bigint(annee) - 1", "has_next_year": "true"},
        "base": {"annee": str(base_year), "trimestre": "NULL", "mois": "NULL"},
        "houses": {"libelle": f"'{HOUSE}'"},
        "territory": {"code_commune": "NULL", "code_departement": "NULL"},
    }
    columns = (*FILTER_COLUMNS, "has_next_year")
    variants = [
        struct(
            lit(role).alias("role"),
            *[expr(f"{overrides.get(name, name)} AS {name}") for name in columns],
        )
        for role, overrides in overrides_by_role.items()
    ]
    base_selections = selections.withColumn("has_next_year", lit(None).cast("boolean"))
    all_variants = base_selections.select("filter_id", inline(array(*variants)))

    sales = star.sales(*FILTER_COLUMNS, "date_key", "prix_m2")
    sales = sales.withColumn(
        "has_next_year", expr(f"annee + 1 < {get_calendar_years(sales).stop}")
    )
    measures_sql = "struct(sale_count, median_prix_m2)"
    return (
        _compute_selection_measures(
            sales, all_variants, columns, "sale_count", "median_prix_m2"
        )
        .groupBy("filter_id")
        .agg(
            *[
                expr(f"max({measures_sql}) FILTER (WHERE role = '{role}') AS {role}")
                for role in overrides_by_role
            ]
        )
        .select(
            "filter_id",
            col("prior.median_prix_m2").alias("prior_prix_m2"),
            relative_change("current.median_prix_m2", "prior.median_prix_m2").alias(
                "yoy_change"
            ),
            index_100("current.median_prix_m2", "base.median_prix_m2").alias(
                "index_100"
            ),
            try_divide("houses.sale_count", "current.sale_count").alias("house_share"),
            relative_change("current.median_prix_m2", "territory.median_prix_m2").alias(
                "territory_gap"
            ),
        )
    )
