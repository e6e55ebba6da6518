"""Single-pass approximate quantiles with bounded error, for when an exact median is too expensive."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, floor, log, percentile_approx

from deedmart.models.staging import drop_null_keys
from deedmart.models.star import Star, with_attributes

# Width ratio of consecutive histogram bins. Keeps each bin's midpoint within 0.5% of its values.
BIN_GROWTH = 1.01


def approx_price_quantiles(star: Star, rank_error: float = 0.001) -> DataFrame:
    """Estimate quartiles of price per m² by year and type, and by type across all years (null `annee`)."""
    # Merging sketches from many tasks can increase the error, so request four times the accuracy.
    accuracy = math.ceil(4 / rank_error)
    quartiles = percentile_approx("prix_m2", [0.25, 0.5, 0.75], accuracy)
    return (
        with_attributes(drop_null_keys(star.fact, "date_key"), ["annee"])
        .groupingSets(
            [["annee", "type_bien_key"], ["type_bien_key"]], "annee", "type_bien_key"
        )
        .agg(count("*").alias("sale_count"), quartiles.alias("q"))
        .selectExpr(
            "annee",
            "type_bien_key",
            "sale_count",
            "q[0] AS p25",
            "q[1] AS p50",
            "q[2] AS p75",
        )
    )


def price_summaries(star: Star) -> DataFrame:
    """Build histograms of price per m² by department, month and type. Unlike medians, histograms are additive.

    Bins are logarithmic and prices in the fact table are bounded, so under the default rules a histogram has at most
    423 bins regardless of the number of sales.
    """
    group_keys = ["code_departement", "annee", "mois", "type_bien_key"]
    return (
        drop_null_keys(star.sales(*group_keys, "prix_m2"), "code_departement", "annee")
        .groupBy(
            *group_keys, floor(log(BIN_GROWTH, "prix_m2")).cast("int").alias("bin")
        )
        .count()
        .groupBy(*group_keys)
        .agg(
            expr(
                "map_from_entries(sort_array(collect_list(struct(bin, count)))) AS histogram"
            )
        )
    )


def medians_from_summaries(summaries: DataFrame) -> DataFrame:
    """Estimate median price per m² from `price_summaries` by department and year, by each alone, and overall."""
    group_keys = ["code_departement", "annee"]
    window = Window.partitionBy(*group_keys)
    return (
        summaries.select(*group_keys, explode("histogram").alias("bin", "sales"))
        .groupingSets(
            [
                [*group_keys, "bin"],
                ["code_departement", "bin"],
                ["annee", "bin"],
                ["bin"],
            ],
            *group_keys,
            "bin",
        )
        .agg(F.sum("sales").alias("sales"))
        .withColumns(
            {
                "sale_count": F.sum("sales").over(window),
                "reached": F.sum("sales").over(window.orderBy("bin")),
            }
        )
        .filter("reached * 2 >= sale_count AND (reached - sales) * 2 <= sale_count")
        .groupBy(*group_keys, "sale_count")
        .agg(expr(f"avg(power({BIN_GROWTH}d, bin + 0.5d)) AS median_prix_m2"))
    )
