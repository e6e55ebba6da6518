"""Price trend reports: year-over-year changes, indices, year-to-date totals and rolling medians."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import add_months, col, expr, lag

from deedmart.functions.calendar import (
    explode_periods,
    month_number,
    month_numbers_for_years,
    year_month,
)
from deedmart.measures.base import measure_overlapping
from deedmart.measures.comparisons import BASE_YEAR, base_100_index, year_over_year
from deedmart.models.dimensions import (
    get_calendar_years,
    build_date_spine,
    each_period,
    type_dimension,
)
from deedmart.models.staging import drop_null_keys
from deedmart.models.star import Star

_YOY_MEASURES = ("median_prix_m2", "prior_prix_m2", "yoy_change")


def monthly_year_over_year(star: Star) -> DataFrame:
    """Compute the year-over-year change in median price per m² by calendar month and property type."""
    group_cols = ["annee_mois", "type_bien_key"]
    sales = star.sales(*group_cols, "date_key", "prix_m2")
    years = get_calendar_years(sales)
    month_spine = each_period(type_dimension(sales), years, "annee_mois")
    return month_spine.join(
        year_over_year(sales, group_cols, years), group_cols, "left"
    ).select(*group_cols, *_YOY_MEASURES)


def commune_year_over_year(star: Star) -> DataFrame:
    """Compute each commune's year-over-year change where it has sales in that year or the prior year."""
    group_cols = ["commune_key", "annee"]
    sales = star.sales(*group_cols, "date_key", "prix_m2")
    return year_over_year(
        drop_null_keys(sales, *group_cols), group_cols, get_calendar_years(sales)
    )


def daily_prior_year(star: Star) -> DataFrame:
    """Compare each calendar day's median price per m² with the same date a year earlier."""
    sales = star.sales("date_key", "prix_m2")
    yoy_changes = year_over_year(sales, ["date_key"], get_calendar_years(sales))
    date_spine = build_date_spine(sales).withColumn(
        "prior_date", add_months("date_key", -12)
    )
    return date_spine.join(yoy_changes, "date_key", "left").select(
        "date_key", "prior_date", *_YOY_MEASURES
    )


def commune_price_index(star: Star, base_year: int = BASE_YEAR) -> DataFrame:
    """Index each commune's yearly median to its base-year value, making trends comparable across price levels."""
    group_cols = ["commune_key", "annee"]
    return base_100_index(
        drop_null_keys(star.sales(*group_cols, "prix_m2"), *group_cols),
        group_cols,
        base_year=base_year,
    )


def year_to_date_measures(star: Star) -> DataFrame:
    """Compute year-to-date sale count, value and median by department and month, with prior-year comparisons."""
    sales = star.sales("code_departement", "date_key", "valeur_fonciere", "prix_m2")
    months = month_numbers_for_years(get_calendar_years(sales))
    valid_sales = drop_null_keys(sales, "code_departement", "date_key").withColumn(
        "month", month_number("date_key")
    )

    def expand_to_year_end(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "month", expr("explode(sequence(month, month - month % 12 + 11))")
        )

    group_cols = ["code_departement", "month"]
    ytd_measures = measure_overlapping(
        valid_sales,
        group_cols,
        expand_to_year_end,
        group_cols,
        "sale_count",
        "total_price",
        "median_prix_m2",
    )
    month_spine = (
        valid_sales.select("code_departement")
        .distinct()
        .withColumn("month", explode_periods(months))
    )
    department_window = Window.partitionBy("code_departement").orderBy("month")
    return (
        month_spine.join(ytd_measures, group_cols, "left")
        .fillna(0, "sale_count")
        .select(
            "code_departement",
            year_month("month").alias("annee_mois"),
            col("sale_count").alias("ytd_sales"),
            col("total_price").alias("ytd_total_price"),
            col("median_prix_m2").alias("ytd_prix_m2"),
            lag("sale_count", 12, 0).over(department_window).alias("prior_ytd_sales"),
            lag("median_prix_m2", 12)
            .over(department_window)
            .alias("prior_ytd_prix_m2"),
        )
    )


def rolling_year_median(star: Star) -> DataFrame:
    """Compute the reliable median price per m² over a trailing 12-month window, by department and property type."""
    series_keys = ["code_departement", "type_bien_key"]
    sales = star.sales(*series_keys, "date_key", "prix_m2")
    months = month_numbers_for_years(get_calendar_years(sales))[11:]
    valid_sales = drop_null_keys(sales, "code_departement", "date_key").withColumn(
        "month", month_number("date_key")
    )

    def expand_to_rolling_windows(df: DataFrame) -> DataFrame:
        exploded = df.withColumn("month", expr("explode(sequence(month, month + 11))"))
        return exploded.filter(f"month >= {months.start} AND month < {months.stop}")

    month_spine = (
        valid_sales.select(*series_keys)
        .distinct()
        .withColumn("month", explode_periods(months))
    )
    group_cols = [*series_keys, "month"]
    return (
        month_spine.join(
            measure_overlapping(
                valid_sales,
                group_cols,
                expand_to_rolling_windows,
                group_cols,
                "sale_count",
                "reliable_prix_m2",
            ),
            group_cols,
            "left",
        )
        .fillna(0, "sale_count")
        .select(
            *series_keys,
            year_month("month").alias("annee_mois"),
            "sale_count",
            "reliable_prix_m2",
        )
    )


def market_peak_and_fall(rolling_medians: DataFrame) -> DataFrame:
    """Find the peak and subsequent drawdown of each `rolling_year_median` series. Break ties by earliest month."""
    series_keys = ["code_departement", "type_bien_key"]
    peak = expr("max_by(point, struct(point.price, -point.month))").over(
        Window.partitionBy(*series_keys)
    )
    return (
        drop_null_keys(rolling_medians, "reliable_prix_m2")
        .selectExpr(
            *series_keys,
            "struct(reliable_prix_m2 AS price, annee_mois AS month) AS point",
        )
        .withColumn("peak", peak)
        .groupBy(*series_keys, "peak")
        .agg(expr("min(point) FILTER (WHERE point.month > peak.month) AS trough"))
        .selectExpr(
            *series_keys,
            "peak.month AS peak_month",
            "peak.price AS peak_prix_m2",
            "trough.month AS trough_month",
            "trough.price AS trough_prix_m2",
            "1 - trough.price / peak.price AS fall",
        )
    )
