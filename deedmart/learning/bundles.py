"""Allocate a bundled transfer's total price across its dwellings and outbuildings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from deedmart.learning.valuation import (
    DWELLING_COLUMNS,
    FEATURES,
    ValuationModel,
    train_valuation,
)
from deedmart.models.fact import (
    assign_keys,
    aggregate_transfers,
    is_retained,
    with_unit_price,
)
from deedmart.models.rules import DEFAULT_RULES, OUTBUILDING, Rules
from deedmart.models.staging import stage_lines
from deedmart.models.star import with_attributes
from deedmart.operators.joins import join_lookup
from deedmart.session import run_concurrently
from deedmart.storage.scratch import checkpointed

_IS_OUTBUILDING = f"type_local = '{OUTBUILDING}'"
_PREMISES_COLUMNS = ("id_parcelle", "type_local", "surface_bati", "nombre_pieces")
_FEATURES = FEATURES | {"annexes": "log1p(outbuildings)"}


def split_bundled_prices(
    raw_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per group of identical premises in each bundled market sale, with its allocated price.

    A bundle is a priced market sale with a dwelling and at least one more dwelling or outbuilding line.
    A model trained on single-dwelling sales estimates standalone dwelling values and the outbuilding premium. The
    price is allocated pro rata to those values, so `allocated_price` sums to `transfer_price` in every transfer.

    `units` counts the identical premises in a row. `recovered` flags dwellings excluded from the fact table that
    are now usable as sales: their price per m² is plausible, the transfer's price is consistent across lines,
    and the transfer includes no commercial or other premises of unknown value.
    """
    lines = stage_lines(raw_lines, carry=["id_parcelle", "nature_culture"])
    transfers, premises = run_concurrently(
        raw_lines.sparkSession,
        lambda: checkpointed(_select_market_transfers(lines, rules)),
        lambda: checkpointed(_extract_premises(lines, rules)),
    )
    model = train_valuation(
        transfers.filter("is_sale AND annee IS NOT NULL"), _FEATURES, rules
    )
    bundles = transfers.filter("nb_locaux_batis + outbuildings > 1").selectExpr(
        "id_mutation",
        "date_key",
        "annee",
        "valeur_fonciere AS transfer_price",
        f"is_clear AND nb_locaux_batis > {rules.max_dwellings} AS is_recoverable",
    )
    return (
        _with_price_shares(
            checkpointed(join_lookup(premises, bundles, ["id_mutation"])), model
        )
        .withColumn("allocated_price", expr("share * transfer_price"))
        .withColumn(
            "prix_m2", expr("try_divide(allocated_price, units * surface_bati)")
        )
        .select(
            "id_mutation",
            "date_key",
            "commune_key",
            *_PREMISES_COLUMNS,
            "units",
            "transfer_price",
            "share",
            "allocated_price",
            "prix_m2",
            (col("is_recoverable") & rules.has_plausible_unit_price())
            .eqNullSafe(True)
            .alias("recovered"),
        )
    )


def _select_market_transfers(lines: DataFrame, rules: Rules) -> DataFrame:
    """Return the priced market transfers with a dwelling: both the training sales and the bundles to split."""
    has_unknown_value = ~rules.has_dwelling_type() & expr(
        f"type_local <> '' AND NOT {_IS_OUTBUILDING}"
    )
    transfers = aggregate_transfers(
        lines,
        rules,
        outbuildings=expr(f"count_if({_IS_OUTBUILDING})"),
        is_clear=expr("min(valeur_fonciere) = max(valeur_fonciere)")
        & (count_if(has_unknown_value) == 0),
    )
    priced = with_unit_price(transfers).filter(
        rules.has_market_nature() & expr("valeur_fonciere > 0")
    )
    extra_cols = ["nb_locaux_batis", "outbuildings", "is_clear", "is_sale"]
    keyed = with_attributes(
        assign_keys(priced.withColumn("is_sale", is_retained(rules)), extra_cols),
        ["annee"],
    )
    return keyed.select(
        "id_mutation",
        "date_key",
        "valeur_fonciere",
        "prix_m2",
        *DWELLING_COLUMNS,
        *extra_cols,
    )


def _extract_premises(lines: DataFrame, rules: Rules) -> DataFrame:
    """Count each transfer's dwellings and outbuildings. Lines repeat per land use, so take the maximum count."""
    group_keys = ["id_mutation", *_PREMISES_COLUMNS]
    location_aggs = [
        F.min(name).alias(name) for name in ("code_commune", "longitude", "latitude")
    ]
    return (
        lines.filter(rules.is_dwelling() | expr(_IS_OUTBUILDING))
        .withColumn(
            "surface_bati", expr(f"if({_IS_OUTBUILDING}, NULL, surface_reelle_bati)")
        )
        .withColumn(
            "nombre_pieces", expr(f"if({_IS_OUTBUILDING}, NULL, nombre_pieces)")
        )
        .groupBy(*group_keys, "nature_culture", "surface_terrain")
        .agg(count("*").alias("units"), *location_aggs)
        .groupBy(*group_keys)
        .agg(
            F.max("units").alias("units"),
            F.max("surface_terrain").alias("surface_terrain"),
            *location_aggs,
        )
        .selectExpr("*", "code_commune AS commune_key", "type_local AS type_bien_key")
    )


def _with_price_shares(premises: DataFrame, model: ValuationModel | None) -> DataFrame:
    """Add each row's `share` of the transfer price. Without a model, allocate it all to dwellings by floor area.

    The outbuildings' combined share is the premium modelled for a single sale with as many outbuildings per dwelling.
    """
    if model:
        estimates = checkpointed(
            model.estimate(premises.withColumn("outbuildings", lit(0)))
        )
        elasticity = max(model.fit.slopes["annexes"], 0.0)
    else:
        estimates = premises.withColumn("estimated_price", col("surface_bati"))
        elasticity = 0.0
    totals = estimates.groupBy("id_mutation").agg(
        expr("sum(units * estimated_price) AS dwellings_value"),
        expr(f"sum(if({_IS_OUTBUILDING}, 0, units)) AS dwelling_units"),
        expr(f"sum(if({_IS_OUTBUILDING}, units, 0)) AS outbuilding_units"),
    )
    dwelling_share = F.pow(expr("1 + outbuilding_units / dwelling_units"), -elasticity)
    share = when(
        expr(_IS_OUTBUILDING), (1 - dwelling_share) * expr("units / outbuilding_units")
    ).otherwise(dwelling_share * expr("units * estimated_price / dwellings_value"))
    return join_lookup(estimates, totals, ["id_mutation"]).withColumn("share", share)
