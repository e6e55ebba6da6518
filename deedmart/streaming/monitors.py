"""Streaming monitors: data quality metrics per load, and the latest version of each revised transfer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from deedmart.functions.calendar import utc_day
from deedmart.functions.parsing import parse_price
from deedmart.models.staging import drop_null_keys, cast_lines
from deedmart.operators.joins import SKETCH_CAPACITY
from deedmart.streaming.streams import upsert_streaming_aggregate

LATE_AFTER_DAYS = 365


def monitor_load_quality(raw: DataFrame, target: str) -> DataFrame:
    """Count total lines, missing values and late-arriving lines per load date and department."""
    key_cols = ["load_day", "code_departement"]
    metrics_df = (
        cast_lines(raw.withColumn("load_day", utc_day("loaded_at")), carry=["load_day"])
        .groupBy(*key_cols)
        .agg(
            expr("count(*) AS line_count"),
            expr("count_if(id_mutation IS NULL) AS missing_id"),
            expr("count_if(date_mutation IS NULL) AS missing_date"),
            expr("count_if(valeur_fonciere IS NULL) AS missing_price"),
            expr(
                f"count_if(datediff(load_day, date_mutation) > {LATE_AFTER_DAYS}) AS late_lines"
            ),
        )
    )
    return upsert_streaming_aggregate(metrics_df, key_cols, target)


def track_latest_revisions(revisions: DataFrame, target: str) -> DataFrame:
    """Maintain one row per revised transfer with its latest version, even when releases arrive out of order.

    The state for each transfer is its line count per release, and the maximum (withdrawn, price) pair of its
    latest release. Both support map-side aggregation, and a micro-batch only writes the transfers it updates.
    """
    # Spark's only count-by-value aggregate is a sketch, which is exact until its capacity is exceeded.
    lines_per_release = expr(
        f"approx_top_k(published_at, {SKETCH_CAPACITY}, {SKETCH_CAPACITY})"
    )
    latest_df = (
        drop_null_keys(revisions, "id_mutation")
        .groupBy("id_mutation")
        .agg(
            lines_per_release.alias("releases"),
            F.max(
                struct(
                    "published_at",
                    "withdrawn",
                    parse_price("valeur_fonciere").alias("price"),
                )
            ).alias("latest"),
        )
        .selectExpr(
            "id_mutation",
            "latest.published_at",
            "bigint(size(releases)) AS version_count",
            "latest.withdrawn",
            "if(latest.withdrawn, 0, array_max(releases).count) AS line_count",
            "if(latest.withdrawn, NULL, latest.price) AS valeur_fonciere",
        )
    )
    return upsert_streaming_aggregate(
        latest_df, ["id_mutation"], target, large_state=True
    )
