"""Forecast each department's monthly sales until the next half-yearly publication.

Per-department counts are noisy, so seasonality and the current level are estimated across all departments and
allocated by each department's recent share of sales. This pooled forecast is blended with the department's count
for the same month a year earlier, using the blend weight that minimises the previous year's absolute error.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, expr, lit

from deedmart.functions.calendar import month_number, year_month
from deedmart.models.staging import drop_null_keys
from deedmart.models.star import Star
from deedmart.session import create_local_dataframe
from deedmart.storage.scratch import checkpointed

HORIZON_MONTHS = 6
SEASON_YEARS = 5
# Pseudocount added to each calendar month to smooth seasonality estimated from very few sales.
SEASON_SMOOTHING = 5
# Monthly decay factor applied to past sales when computing a department's share.
SHARE_DECAY = 0.95
BLEND_WEIGHTS = (0.0, 0.25, 0.5, 0.75, 1.0)

_SCHEMA = "code_departement string, annee_mois int, is_backtest boolean, actual_sales bigint, forecast_sales double"


def forecast_monthly_sales(star: Star) -> DataFrame:
    """Forecast the six months after the calendar ends, and backtest its last six using only earlier sales."""
    sales = drop_null_keys(star.sales("code_departement", "date_key"), "date_key")
    counts = checkpointed(
        sales.groupBy(
            "code_departement", month_number("date_key").alias("month")
        ).count()
    )
    count_with_department = expr("sum(if(code_departement IS NULL, 0, count))")
    totals = dict(counts.groupBy("month").agg(count_with_department).collect())
    if not totals:
        return create_local_dataframe(sales.sparkSession, [], _SCHEMA)

    calendar_end = (max(totals) // 12 + 1) * 12
    origins = (calendar_end - HORIZON_MONTHS, calendar_end)
    candidates = checkpointed(
        _build_candidate_forecasts(
            counts, totals, [*origins, *[origin - 12 for origin in origins]]
        )
    )
    blend_errors = array(
        *[
            F.sum(F.abs(expr(f"{_blend_sql(weight)} - actual")))
            for weight in BLEND_WEIGHTS
        ]
    )
    past_errors = dict(candidates.groupBy("origin").agg(blend_errors).collect())
    best_weights = {
        origin + 12: min(zip(errors, BLEND_WEIGHTS, strict=True))[1]
        for origin, errors in past_errors.items()
    }

    backtest_sql, forecast_sql = (
        _blend_sql(best_weights.get(origin, 0.0)) for origin in origins
    )
    return candidates.filter(f"origin >= {calendar_end - HORIZON_MONTHS}").select(
        "code_departement",
        year_month("month").alias("annee_mois"),
        expr(f"month < {calendar_end} AS is_backtest"),
        expr(f"if(month < {calendar_end}, actual, NULL) AS actual_sales"),
        expr(
            f"if(month < {calendar_end}, {backtest_sql}, {forecast_sql}) AS forecast_sales"
        ),
    )


def _blend_sql(last_year_weight: float) -> str:
    return f"({1 - last_year_weight}d * pooled + {last_year_weight}d * last_year)"


def _forecast_total_sales(totals: Mapping[int, int], origin: int) -> list[float]:
    """Forecast total monthly sales across departments starting at `origin`, using only earlier months."""
    full_years = min(SEASON_YEARS, (origin - min(totals)) // 12)
    seasonality = [SEASON_SMOOTHING] * 12
    for month in range(origin - 12 * full_years, origin):
        seasonality[month % 12] += totals.get(month, 0)
    lookback = range(origin - HORIZON_MONTHS, origin)
    level = sum(totals.get(month, 0) for month in lookback) / sum(
        seasonality[month % 12] for month in lookback
    )
    return [
        level * seasonality[month % 12]
        for month in range(origin, origin + HORIZON_MONTHS)
    ]


def _build_candidate_forecasts(
    counts: DataFrame, totals: Mapping[int, int], origins: list[int]
) -> DataFrame:
    """Return the `pooled` forecast and the `last_year` and `actual` counts per department, origin and month."""
    join_keys = ["code_departement", "month"]
    total_weights = {
        origin: sum(
            sales * SHARE_DECAY ** (origin - month)
            for month, sales in totals.items()
            if month < origin
        )
        for origin in origins
    }
    total_forecasts = create_local_dataframe(
        counts.sparkSession,
        [
            (origin, origin + step, total, total_weights[origin])
            for origin in origins
            for step, total in enumerate(_forecast_total_sales(totals, origin))
        ],
        "origin int, month int, total double, total_weight double",
    )
    department_weights = (
        drop_null_keys(counts, "code_departement")
        .withColumn("origin", explode(lit(origins)))
        .groupBy("code_departement", "origin")
        .agg(
            expr(
                f"sum(if(month < origin, count * power({SHARE_DECAY}d, origin - month), 0)) AS weight"
            )
        )
    )
    return (
        department_weights.join(total_forecasts, "origin")
        .join(counts.selectExpr(*join_keys, "count AS actual"), join_keys, "left")
        .join(
            counts.selectExpr(
                "code_departement", "month + 12 AS month", "count AS last_year"
            ),
            join_keys,
            "left",
        )
        .withColumn("pooled", expr("total * try_divide(weight, total_weight)"))
        .fillna(0)
    )
