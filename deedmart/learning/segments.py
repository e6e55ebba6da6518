"""Cluster communes into market segments for peer comparison."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, avg, col, count, expr, lit

from deedmart.errors import DeedmartError
from deedmart.measures.base import MIN_RELIABLE_SALES
from deedmart.models.rules import HOUSE
from deedmart.models.staging import drop_null_keys
from deedmart.models.star import Star
from deedmart.operators.joins import join_groups
from deedmart.operators.quantiles import aggregate, median
from deedmart.storage.scratch import checkpointed

PROFILE_FEATURES = ("median_prix_m2", "median_area", "house_share")
MAX_KMEANS_ATTEMPTS = 50


def commune_profiles(star: Star, min_sales: int = MIN_RELIABLE_SALES) -> DataFrame:
    """Compute the median unit price, median area and share of houses for communes with at least `min_sales` sales."""
    profiles = aggregate(
        drop_null_keys(
            star.sales("commune_key", "type_bien_key", "surface_bati", "prix_m2"),
            "commune_key",
        ),
        ["commune_key"],
        sale_count=count("*"),
        median_prix_m2=median("prix_m2"),
        median_area=median("surface_bati"),
        house_share=expr(f"count_if(type_bien_key = '{HOUSE}') / count(*)"),
    )
    return profiles.filter(f"sale_count >= {min_sales}").drop("sale_count")


def segment_communes(profiles: DataFrame, num_segments: int = 4) -> DataFrame:
    """Add a `segment` column using k-means on the standardised features, numbered from 1 by ascending price.

    K-means runs to convergence and is retried with a new seed if any cluster is empty. Fewer than `num_segments`
    segments are returned only if there are fewer distinct profiles.
    """
    profiles = checkpointed(profiles)
    num_segments = (
        profiles.select(*PROFILE_FEATURES).distinct().limit(num_segments).count()
    )
    if num_segments < 2:
        return profiles.withColumn("segment", lit(1))

    feature_stats = profiles.selectExpr(
        *[
            f"struct(avg({name}) AS mean, stddev_pop({name}) AS deviation) AS {name}_spread"
            for name in PROFILE_FEATURES
        ]
    )
    z_scores = [
        f"coalesce(try_divide({name} - {name}_spread.mean, {name}_spread.deviation), 0)"
        for name in PROFILE_FEATURES
    ]
    features = join_groups(profiles, feature_stats, []).withColumn(
        "features", array_to_vector(array(*map(expr, z_scores)))
    )
    for seed in range(MAX_KMEANS_ATTEMPTS):
        clustered = (
            KMeans(k=num_segments, seed=seed, tol=1e-12, maxIter=10_000)
            .fit(features)
            .transform(features)
        )
        cluster_prices = (
            clustered.groupBy("prediction")
            .agg(avg("median_prix_m2").alias("price"))
            .collect()
        )
        if len(cluster_prices) == num_segments:
            ids_by_price = [
                row.prediction
                for row in sorted(
                    cluster_prices, key=lambda row: (row.price, row.prediction)
                )
            ]
            segment = array_position(lit(ids_by_price), col("prediction")).cast("int")
            return clustered.select(*profiles.columns, segment.alias("segment"))
    raise DeedmartError(f"No start of k-means gave {num_segments} non-empty segments")
