"""Geographic price reports: commune rankings and price gaps between a territory and its parent."""

import math
from statistics import NormalDist

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    desc,
    expr,
    isnull,
    lit,
    rank,
    when,
)

from deedmart.measures.base import MIN_RELIABLE_SALES, measure, reliable_median
from deedmart.measures.comparisons import territory_gap
from deedmart.models.staging import drop_null_keys
from deedmart.models.star import Star
from deedmart.operators.joins import join_lookup
from deedmart.operators.ordering import top_n
from deedmart.operators.quantiles import Quantile, aggregate, median

_MASK_UNRELIABLE_SQL = "if(reliable_prix_m2 IS NULL, NULL, {0}) AS {0}"


def top_communes(star: Star, count: int = 10, min_sales: int = 50) -> DataFrame:
    """Return the top commune names by median price per m². Identical names are grouped, as are null names."""
    sales = drop_null_keys(
        star.sales("commune_key", "nom_commune", "prix_m2"), "commune_key"
    )
    stats = measure(sales, ["nom_commune"], "median_prix_m2", "sale_count").filter(
        f"sale_count >= {min_sales}"
    )
    return top_n(
        stats,
        [-col("median_prix_m2"), isnull("nom_commune"), col("nom_commune")],
        count,
    )


def commune_extremes(
    star: Star, count: int = 10, min_sales: int = MIN_RELIABLE_SALES
) -> DataFrame:
    """Return the most and least expensive communes with at least `min_sales` sales, grouped by key, not just name."""
    group_keys = ["commune_key", "nom_commune"]
    sales = drop_null_keys(star.sales(*group_keys, "prix_m2"), "commune_key")
    communes = measure(sales, group_keys, "sale_count", "median_prix_m2").filter(
        f"sale_count >= {min_sales}"
    )
    price = col("median_prix_m2")
    most_expensive, least_expensive = (
        top_n(communes, [sort_key, col("commune_key")], count).select(
            lit(side).alias("side"), "*"
        )
        for side, sort_key in (("dearest", -price), ("cheapest", price))
    )
    return most_expensive.unionByName(least_expensive)


def commune_gap_map(star: Star) -> DataFrame:
    """Return each commune's gap to the median of all loaded sales, or null if it has too few sales to map reliably."""
    communes = star.communes.select("commune_key", "nom_commune")
    return (
        territory_gap(
            star.sales("commune_key", "prix_m2"), ["commune_key"], cells=communes
        )
        .select("*", reliable_median())
        .selectExpr(
            "commune_key",
            "nom_commune",
            "coalesce(sale_count, 0) AS sale_count",
            "reliable_prix_m2",
            "baseline_prix_m2",
            _MASK_UNRELIABLE_SQL.format("gap"),
        )
    )


def median_confidence_intervals(star: Star, confidence: float = 0.95) -> DataFrame:
    """Compute a confidence interval for the median price per commune, year and property type.

    This measures reliability more precisely than a minimum sale count. The interval is rank-based and therefore
    distribution-free. It is null when even the full price range would not cover the true median at the requested
    confidence level. `margin` is the interval's half-width as a fraction of the median.
    """
    group_keys = ["commune_key", "annee", "type_bien_key"]
    z_score = NormalDist().inv_cdf((1 + confidence) / 2)
    intervals = aggregate(
        drop_null_keys(star.sales(*group_keys, "prix_m2"), *group_keys),
        group_keys,
        sale_count=F.count("*"),
        median_prix_m2=median("prix_m2"),
        low_prix_m2=Quantile("prix_m2", 0.5, -z_score),
        high_prix_m2=Quantile("prix_m2", 0.5, z_score),
    )
    has_min_sales = col("sale_count") >= 1 - math.log2(1 - confidence)
    masked = intervals.withColumns(
        {
            bound: when(has_min_sales, col(bound))
            for bound in ("low_prix_m2", "high_prix_m2")
        }
    )
    return masked.withColumn(
        "margin", expr("(high_prix_m2 - low_prix_m2) / 2 / median_prix_m2")
    )


def gap_to_department(star: Star) -> DataFrame:
    """Return each commune's gap to its department's median price, per year and property type."""
    group_keys = ["commune_key", "annee", "type_bien_key", "code_departement"]
    sales = drop_null_keys(star.sales(*group_keys, "prix_m2"), "commune_key", "annee")
    gaps = territory_gap(sales, group_keys, within=["code_departement"])
    return gaps.withColumnRenamed("baseline_prix_m2", "department_prix_m2")


def region_comparison(star: Star, departments: DataFrame) -> DataFrame:
    """Return each department's rank within its region and gap to the regional median, per year and property type."""
    group_keys = ["code_region", "code_departement", "annee", "type_bien_key"]
    regions = departments.select("code_departement", "code_region")
    sales = drop_null_keys(
        star.sales("code_departement", "annee", "type_bien_key", "prix_m2"), "annee"
    )
    rank_window = Window.partitionBy("code_region", "annee", "type_bien_key").orderBy(
        desc("reliable_prix_m2")
    )
    return (
        territory_gap(
            join_lookup(sales, regions, ["code_departement"]),
            group_keys,
            within=["code_region"],
        )
        .select("*", reliable_median())
        .withColumn("region_rank", rank().over(rank_window))
        .selectExpr(
            *group_keys,
            "sale_count",
            "reliable_prix_m2",
            "baseline_prix_m2 AS region_prix_m2",
            _MASK_UNRELIABLE_SQL.format("gap"),
            _MASK_UNRELIABLE_SQL.format("region_rank"),
        )
    )


def constant_boundary_prices(star: Star, successors: DataFrame) -> DataFrame:
    """Restate yearly prices using current commune boundaries. Codes without a known successor are left unchanged."""
    group_keys = ["current_code", "annee"]
    code_mapping = successors.selectExpr("code_commune AS commune_key", "current_code")
    sales = drop_null_keys(
        star.sales("commune_key", "annee", "prix_m2"), "commune_key", "annee"
    )
    restated = join_lookup(sales, code_mapping, ["commune_key"], "left").withColumn(
        "current_code", coalesce("current_code", "commune_key")
    )
    source_code_counts = restated.groupBy(*group_keys).agg(
        count_distinct("commune_key").alias("source_codes")
    )
    return (
        measure(
            restated, group_keys, "sale_count", "median_prix_m2", "reliable_prix_m2"
        )
        .join(source_code_counts, group_keys)
        .select(
            *group_keys,
            "sale_count",
            "source_codes",
            "median_prix_m2",
            "reliable_prix_m2",
        )
    )
