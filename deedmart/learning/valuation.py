"""Dwelling valuation model based on location, property type and size.

The log price per m² is the sum of three terms: a linear function of the dwelling's features, a year effect
and a location effect. The first two are estimated from within-commune variation in sales.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, expr, greatest, least, lit, ln

from deedmart.measures.base import measure
from deedmart.models.dimensions import get_calendar_years
from deedmart.models.rules import DEFAULT_RULES, HOUSE, Rules
from deedmart.models.staging import drop_null_keys
from deedmart.models.star import Star
from deedmart.operators.joins import HotKeys, join_groups, join_lookup
from deedmart.operators.quantiles import aggregate, median
from deedmart.operators.regression import PanelFit, fit_panel
from deedmart.session import run_concurrently
from deedmart.storage.scratch import checkpointed

# Input columns required to value a dwelling.
DWELLING_COLUMNS = (
    "annee",
    "commune_key",
    "type_bien_key",
    "surface_bati",
    "surface_terrain",
    "longitude",
    "latitude",
)

FEATURES = {
    "house": f"if(type_bien_key = '{HOUSE}', 1d, 0d)",
    "area": "ln(surface_bati)",
    "house_area": f"if(type_bien_key = '{HOUSE}', ln(surface_bati), 0d)",
    "land": "log1p(greatest(surface_terrain, 0d))",
}

# (grouping keys, prior weight), coarsest first. The weight, in number of sales, sets shrinkage toward the parent level.
LOCATION_LEVELS = (
    (("territory",), 0.0),
    (("department",), 5.0),
    (("commune_key",), 1.5),
    (("commune_key", "type_bien_key"), 30.0),
    (("longitude", "latitude"), 12.0),
)


def _with_location_levels(dwellings: DataFrame) -> DataFrame:
    """Add the two coarsest location keys. The department code is a prefix of the commune code."""
    return dwellings.selectExpr(
        "*",
        "surface_bati IS NOT NULL AS territory",
        "left(commune_key, 2) AS department",
    )


def find_hot_location_keys(dwellings: DataFrame) -> HotKeys:
    """Find the skewed join keys at every location level. `dwellings` should be materialized."""
    return HotKeys(
        _with_location_levels(dwellings), *[keys for keys, _ in LOCATION_LEVELS]
    )


@dataclass(frozen=True)
class ValuationModel:
    """A trained model. `places` holds per-location sale counts and residual sums for each of `LOCATION_LEVELS`."""

    features: Mapping[str, str]
    fit: PanelFit
    places: list[DataFrame]
    rules: Rules

    def estimate(
        self, dwellings: DataFrame, hot_keys: HotKeys | None = None
    ) -> DataFrame:
        """Add `estimated_price`. An unseen location falls back to the effect of its parent level."""
        hot_keys = hot_keys or find_hot_location_keys(dwellings)
        df = _with_location_levels(dwellings).withColumn("level", lit(0.0))
        for (keys, prior_weight), stats in zip(
            LOCATION_LEVELS, self.places, strict=True
        ):
            smoothed = expr(
                f"coalesce((place_total + {prior_weight}d * level) / (place_sales + {prior_weight}d), level)"
            )
            df = join_lookup(df, stats, keys, "left", hot_keys).withColumn(
                "level", smoothed
            )
            df = df.drop("place_total", "place_sales")
        unit_price = exp(col("level") + _linear_predictor(self.features, self.fit))
        clamped = least(
            greatest(unit_price, lit(self.rules.prix_m2_min)),
            lit(self.rules.prix_m2_max),
        )
        return df.select(
            *dwellings.columns, (clamped * col("surface_bati")).alias("estimated_price")
        )


def _linear_predictor(features: Mapping[str, str], fit: PanelFit) -> Column:
    """Return the feature and year contribution to the log price. Unseen years use the latest training year."""
    effects = ", ".join(f"{year}L, {effect!r}d" for year, effect in fit.effects.items())
    year = f"coalesce(map({effects})[annee], {fit.effects[max(fit.effects)]!r}d)"
    return expr(
        " + ".join(
            [
                year,
                *[
                    f"{slope!r}d * {features[name]}"
                    for name, slope in fit.slopes.items()
                ],
            ]
        )
    )


def train_valuation(
    sales: DataFrame,
    features: Mapping[str, str] = FEATURES,
    rules: Rules = DEFAULT_RULES,
) -> ValuationModel | None:
    """Train a model on dated sales with `DWELLING_COLUMNS` and `prix_m2`. Return None if there are no sales."""
    sales_with_keys = _with_location_levels(sales)
    inputs = sales_with_keys.withColumns(
        {"price": ln("prix_m2")} | {name: expr(sql) for name, sql in features.items()}
    )
    fits = fit_panel(
        inputs, "territory", "commune_key", "annee", "price", list(features)
    )
    if not fits:
        return None
    (fit,) = fits.values()
    residuals = sales_with_keys.withColumn(
        "level", ln("prix_m2") - _linear_predictor(features, fit)
    )

    def aggregate_residuals(keys: tuple[str, ...]) -> DataFrame:
        grouped = drop_null_keys(residuals, *keys).groupBy(*keys)
        return checkpointed(
            grouped.agg(
                count("*").alias("place_sales"), F.sum("level").alias("place_total")
            )
        )

    stats = run_concurrently(
        sales.sparkSession,
        *[partial(aggregate_residuals, keys) for keys, _ in LOCATION_LEVELS],
    )
    return ValuationModel(features, fit, stats, rules)


def score_latest_year(star: Star) -> DataFrame:
    """Score the latest year's sales with the model and a simple baseline, both trained on earlier years only.

    `baseline_price` uses the reliable median price per m² for the same commune and property type, falling back
    to the overall median.
    """
    sales = star.sales(
        "id_mutation", "date_key", "valeur_fonciere", "prix_m2", *DWELLING_COLUMNS
    )
    latest_year = get_calendar_years(sales).stop - 1
    training = sales.filter(f"annee < {latest_year}")
    holdout = sales.filter(f"annee = {latest_year}").select(
        "id_mutation", "valeur_fonciere", *DWELLING_COLUMNS
    )

    market_keys = ["commune_key", "type_bien_key"]
    model, market_medians, overall_median = run_concurrently(
        sales.sparkSession,
        lambda: train_valuation(training, rules=star.rules),
        lambda: checkpointed(measure(training, market_keys, "reliable_prix_m2")),
        lambda: measure(training, [], "median_prix_m2"),
    )
    hot_keys = find_hot_location_keys(holdout)
    scored = (
        model.estimate(holdout, hot_keys)
        if model
        else holdout.withColumn("estimated_price", expr("double(NULL)"))
    )
    return join_groups(
        join_lookup(scored, market_medians, market_keys, "left", hot_keys),
        overall_median,
        [],
    ).selectExpr(
        "id_mutation",
        "valeur_fonciere",
        "estimated_price",
        "surface_bati * coalesce(reliable_prix_m2, median_prix_m2) AS baseline_price",
    )


def valuation_errors(scored: DataFrame) -> DataFrame:
    """Return one row with the median relative errors of the model and the baseline.

    `scored` is the materialized output of `score_latest_year`.
    """
    errors = scored.selectExpr(
        "abs(estimated_price / valeur_fonciere - 1) AS model",
        "abs(baseline_price / valeur_fonciere - 1) AS baseline",
    )
    return aggregate(
        errors,
        [],
        sales=count("*"),
        model_error=median("model"),
        baseline_error=median("baseline"),
    )
