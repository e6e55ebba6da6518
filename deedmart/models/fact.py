"""The fact table: one row per single-dwelling market sale. A price repeated across source lines is counted once.

`within` lists extra grouping keys that separate independent datasets, such as one per extract file.
`carry` lists extra columns to pass through from a sale's dwelling line.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from deedmart.models.rules import DEFAULT_RULES, Rules
from deedmart.operators.joins import join_lookup

# Aggregates over a transfer's dwelling lines. `min` picks a label deterministically.
_SALE_AGGREGATES = {
    "nb_locaux_batis": "count(*)",
    "date_mutation": "min(date_mutation)",
    "nature_mutation": "min(nature_mutation)",
    "valeur_fonciere": "max(valeur_fonciere)",
    "type_local": "min(type_local)",
    "surface_bati": "sum(surface_reelle_bati)",
    "nombre_pieces": "max(nombre_pieces)",
    "surface_terrain": "sum(coalesce(surface_terrain, 0d))",
    "code_commune": "min(code_commune)",
    "nom_commune": "min(nom_commune)",
    "code_departement": "min(code_departement)",
    "longitude": "avg(longitude)",
    "latitude": "avg(latitude)",
}

# Fact table columns, in order, as SQL expressions over an aggregated sale.
FACT_COLUMNS = {
    "mutation_key": "md5(id_mutation)",
    "id_mutation": "id_mutation",
    "date_mutation": "date_mutation",
    "date_key": "date_mutation",
    "commune_key": "code_commune",
    "type_bien_key": "type_local",
    "valeur_fonciere": "valeur_fonciere",
    "surface_bati": "surface_bati",
    "surface_terrain": "surface_terrain",
    "nombre_pieces": "nombre_pieces",
    "prix_m2": "prix_m2",
    "longitude": "longitude",
    "latitude": "latitude",
}


def filter_dwellings(lines: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter staged lines to houses and flats above the minimum floor area."""
    return lines.filter(rules.is_dwelling())


def _build_aggregate_columns(
    aggregates: Mapping[str, str], filter_clause: str = ""
) -> list[Column]:
    return [
        F.expr(f"{aggregate} {filter_clause} AS `{name}`")
        for name, aggregate in aggregates.items()
    ]


def collapse_to_sale(dwellings: DataFrame) -> DataFrame:
    """Aggregate dwelling lines to one row per transfer. Map-side aggregation prevents skew from large transfers."""
    return dwellings.groupBy("id_mutation").agg(
        *_build_aggregate_columns(_SALE_AGGREGATES)
    )


def _aggregate_with_encoded_labels(
    lines: DataFrame,
    rules: Rules,
    within: Sequence[str],
    extra_aggregates: Sequence[Column],
    filter_clause: str = "",
) -> DataFrame:
    """Aggregate like `collapse_to_sale`, but return null for a type or nature that `rules` does not list.

    Both labels are encoded as integer ranks. Without string aggregates, Spark uses hash rather than sort aggregation.
    """
    allowed_labels = {
        "type_local": sorted(set(rules.dwelling_types)),
        "nature_mutation": sorted(set(rules.natures)),
    }
    aggregates = _SALE_AGGREGATES | {
        name: f"min({name}_rank)" for name in allowed_labels
    }
    return (
        lines.withColumns(
            {
                f"{name}_rank": _encode_label(col(name), labels)
                for name, labels in allowed_labels.items()
            }
        )
        .groupBy(*within, "id_mutation")
        .agg(*_build_aggregate_columns(aggregates, filter_clause), *extra_aggregates)
        .withColumns(
            {
                name: _decode_label(col(name), labels)
                for name, labels in allowed_labels.items()
            }
        )
    )


def _encode_label(column: Column, labels: Sequence[str]) -> Column:
    """Encode a string as an order-preserving rank: odd if it is one of the sorted `labels`, even otherwise."""
    return sum(
        (column >= label).cast("int") + (column > label).cast("int") for label in labels
    )


def _decode_label(rank: Column, labels: Sequence[str]) -> Column:
    return coalesce(
        *[when(rank == 2 * index + 1, label) for index, label in enumerate(labels)]
    )


def aggregate_dwellings(
    lines: DataFrame,
    rules: Rules = DEFAULT_RULES,
    within: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Aggregate to one row per transfer that has a dwelling, ready to be filtered by `rules`."""
    return _aggregate_with_encoded_labels(
        filter_dwellings(lines, rules),
        rules,
        within,
        [F.min(name).alias(name) for name in carry],
    )


def aggregate_transfers(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, **totals: Column
) -> DataFrame:
    """Aggregate like `aggregate_dwellings`, but keep transfers without a dwelling and add `totals` over all lines."""
    flagged = lines.withColumn("is_dwelling", rules.is_dwelling().eqNullSafe(True))
    extra_aggregates = [total.alias(name) for name, total in totals.items()]
    return _aggregate_with_encoded_labels(
        flagged, rules, (), extra_aggregates, "FILTER (WHERE is_dwelling)"
    )


def single_dwelling_to_sale(dwellings: DataFrame) -> DataFrame:
    """Derive the `collapse_to_sale` columns without aggregating. Each line must be its transfer's only dwelling."""
    return dwellings.withColumnRenamed(
        "surface_reelle_bati", "surface_bati"
    ).withColumns(
        {
            "nb_locaux_batis": lit(1),
            "surface_terrain": F.expr("coalesce(surface_terrain, 0d)"),
        }
    )


def with_unit_price(sales: DataFrame) -> DataFrame:
    """Add the unrounded price per square meter, or null if the area is 0."""
    return sales.withColumn(
        "prix_m2", F.expr("try_divide(valeur_fonciere, surface_bati)")
    )


def is_single_dwelling_sale(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether an aggregated transfer is a single-dwelling market sale, regardless of price."""
    return (
        F.expr(f"nb_locaux_batis <= {rules.max_dwellings}") & rules.has_market_nature()
    )


def is_retained(rules: Rules = DEFAULT_RULES) -> Column:
    """Return whether an aggregated transfer qualifies for the fact table. Apply `with_unit_price` first."""
    return (
        is_single_dwelling_sale(rules)
        & F.expr("valeur_fonciere > 0")
        & rules.has_plausible_unit_price()
    )


def assign_keys(sales: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Select the fact table columns, including a hashed surrogate key and a foreign key for each dimension."""
    return sales.selectExpr(
        *[f"{expr} AS {name}" for name, expr in FACT_COLUMNS.items()], *carry
    )


def build_fact_rows(
    sales: DataFrame, rules: Rules = DEFAULT_RULES, carry: Sequence[str] = ()
) -> DataFrame:
    """Build fact rows from the aggregated transfers that pass the rules."""
    return assign_keys(with_unit_price(sales).filter(is_retained(rules)), carry)


def fact_sales(
    lines: DataFrame,
    rules: Rules = DEFAULT_RULES,
    within: Sequence[str] = (),
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build the fact table from staged lines in a single shuffle.

    Dwelling lines are counted before filtering on nature and price: filtering first would let a two-dwelling
    transfer pass as a single-dwelling sale.
    """
    return build_fact_rows(
        aggregate_dwellings(lines, rules, within, carry), rules, [*within, *carry]
    )


def diff_facts(old_fact: DataFrame, new_fact: DataFrame) -> DataFrame:
    """Return the sales that differ between two fact tables, with their id, `old` and `new` rows and `change` type."""
    row = struct(*FACT_COLUMNS)
    before = old_fact.select("id_mutation", row.alias("old"))
    after = new_fact.select("id_mutation", row.alias("new"))
    return classify_changes(before.join(after, "id_mutation", "full"))


def classify_changes(pairs: DataFrame) -> DataFrame:
    """Keep rows where `old` and `new` differ, and set `change` to insert, update or delete."""
    change_type_sql = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return pairs.filter("old IS DISTINCT FROM new").withColumn(
        "change", F.expr(change_type_sql)
    )


def retained_sale_lines(
    lines: DataFrame, fact: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Drill through from each sale to all of its source lines, including land and outbuildings."""
    prices = fact.selectExpr("id_mutation", "valeur_fonciere AS sale_price")
    return join_lookup(lines, prices, ["id_mutation"]).select(
        F.expr(FACT_COLUMNS["mutation_key"]).alias("mutation_key"),
        "id_mutation",
        "type_local",
        "surface_reelle_bati",
        "surface_terrain",
        col("valeur_fonciere").alias("line_price"),
        "sale_price",
        rules.is_dwelling().eqNullSafe(True).alias("is_dwelling"),
    )
