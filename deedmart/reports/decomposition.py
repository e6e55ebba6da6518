"""Decomposition of median price changes into a price effect and a sales mix effect."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from deedmart.models.staging import drop_null_keys
from deedmart.models.star import Star
from deedmart.operators.joins import join_lookup
from deedmart.operators.quantiles import aggregate, median, weighted_median
from deedmart.storage.scratch import checkpointed

_STRATUM_KEYS = ["commune_key", "type_bien_key"]
_GROUP_KEYS = ["code_departement", "annee"]


def _value_at_year_offset(offset: int, column: str, *partition_keys: str) -> Column:
    """Return the value of `column` at `offset` years from the current row, or null if that year has no row."""
    return F.max(column).over(
        Window.partitionBy(*partition_keys)
        .orderBy("annee")
        .rangeBetween(offset, offset)
    )


def price_change_decomposition(star: Star) -> DataFrame:
    """Decompose each department's year-over-year ratio of median price per m² into `price_factor` * `mix_factor`.

    The price factor is like-for-like: it uses only strata (commune and property type) with sales in both years, and
    reweights the current year's sales to match each stratum's prior-year count. The mix factor is the residual.
    Both are null if no stratum has sales in both years.
    """
    sales = drop_null_keys(
        star.sales(*_GROUP_KEYS, *_STRATUM_KEYS, "prix_m2"), *_GROUP_KEYS
    )
    counts = sales.groupBy(*_STRATUM_KEYS, "annee").count()
    stratum_weights = counts.select(
        *_STRATUM_KEYS,
        "annee",
        (_value_at_year_offset(-1, "count", *_STRATUM_KEYS) / col("count")).alias(
            "weight"
        ),
        _value_at_year_offset(1, "count", *_STRATUM_KEYS)
        .isNotNull()
        .alias("sold_again"),
    )
    weighted = join_lookup(
        sales, checkpointed(stratum_weights), [*_STRATUM_KEYS, "annee"]
    )
    weighted = checkpointed(
        weighted.selectExpr(
            *_GROUP_KEYS,
            "prix_m2",
            "weight",
            "if(sold_again, prix_m2, NULL) AS comparable",
        )
    )

    yearly_stats = aggregate(
        weighted,
        _GROUP_KEYS,
        sale_count=count("*"),
        matched_sales=count("weight"),
        median_prix_m2=median("prix_m2"),
        comparable_prix_m2=median("comparable"),
    )
    constant_mix = weighted_median(weighted, _GROUP_KEYS, "prix_m2", "weight")
    return (
        yearly_stats.join(constant_mix, _GROUP_KEYS, "left")
        .select(
            *_GROUP_KEYS,
            "sale_count",
            "matched_sales",
            "median_prix_m2",
            _value_at_year_offset(-1, "median_prix_m2", "code_departement").alias(
                "prior_prix_m2"
            ),
            col("prix_m2").alias("constant_mix_prix_m2"),
            (
                col("prix_m2")
                / _value_at_year_offset(-1, "comparable_prix_m2", "code_departement")
            ).alias("price_factor"),
        )
        .filter("prior_prix_m2 IS NOT NULL")
        .withColumn("mix_factor", expr("median_prix_m2 / prior_prix_m2 / price_factor"))
    )
