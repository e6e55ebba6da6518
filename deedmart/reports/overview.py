"""Market overview reports: headline medians, totals and price distributions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, expr, try_divide

from deedmart.measures.base import BASE_MEASURES, measure, measure_overlapping
from deedmart.measures.comparisons import BASE_YEAR, base_100_index, year_over_year
from deedmart.models.dimensions import (
    get_calendar_years,
    date_dimension,
    each_period,
    type_dimension,
)
from deedmart.models.staging import drop_null_keys
from deedmart.models.star import Star
from deedmart.operators.ordering import with_position
from deedmart.operators.quantiles import Quantile, aggregate

PERCENTILES = (10, 25, 50, 75, 90)


def median_by_year_type(star: Star) -> DataFrame:
    """Return the median price per m² and sale count by year and property type."""
    group_cols = ["annee", "type_bien_key"]
    return measure(
        drop_null_keys(star.sales(*group_cols, "prix_m2"), "annee"),
        group_cols,
        "median_prix_m2",
        "sale_count",
    )


def overview_kpis(star: Star) -> DataFrame:
    """Return the sale count, median price per m² and year-over-year change for each calendar year."""
    sales = star.sales("date_key", "annee", "prix_m2")
    years = get_calendar_years(sales)
    year_spine = sales.sparkSession.range(
        years.start, years.stop, numPartitions=1
    ).toDF("annee")
    return year_spine.join(
        year_over_year(sales, ["annee"], years), "annee", "left"
    ).selectExpr(
        "annee", "nullif(sale_count, 0) AS sale_count", "median_prix_m2", "yoy_change"
    )


def index_by_type(star: Star, base_year: int = BASE_YEAR) -> DataFrame:
    """Return the base-100 price index for each property type and calendar quarter."""
    group_cols = ["annee_trimestre", "type_bien_key"]
    sales = star.sales(*group_cols, "date_key", "annee", "prix_m2")
    quarter_spine = each_period(
        type_dimension(sales), get_calendar_years(sales), "annee_trimestre", months=3
    )
    price_index = base_100_index(sales, group_cols, base_year=base_year)
    return quarter_spine.join(price_index, group_cols, "left").select(
        *group_cols, "median_prix_m2", "index_100"
    )


def monthly_sales(star: Star) -> DataFrame:
    """Count sales per calendar month, including months with no sales."""
    sales = star.sales("date_key", "annee_mois")
    month_spine = (
        date_dimension(sales)
        .filter("jour_du_mois = 1")
        .select("annee_mois", "nom_mois")
    )
    return month_spine.join(
        measure(sales, ["annee_mois"], "sale_count"), "annee_mois", "left"
    ).fillna(0, "sale_count")


def seasonality_by_type(star: Star) -> DataFrame:
    """Aggregate sales by month of year and property type, numbering rows in calendar and display order."""
    group_cols = ["mois", "ordre_affichage", "nom_mois", "libelle"]
    aggregated = measure(
        drop_null_keys(star.sales(*group_cols, "prix_m2"), "mois"),
        group_cols,
        "sale_count",
        "median_prix_m2",
    )
    return with_position(aggregated, [col("mois"), col("ordre_affichage")]).drop(
        "mois", "ordre_affichage"
    )


def market_measures(star: Star) -> DataFrame:
    """Compute the six base measures by commune, year and property type."""
    group_cols = ["commune_key", "annee", "type_bien_key"]
    return measure(
        star.sales(*group_cols, "valeur_fonciere", "surface_bati", "prix_m2"),
        group_cols,
        *BASE_MEASURES,
    )


def measures_with_totals(star: Star) -> DataFrame:
    """Aggregate by department, year and type with all subtotals. Flags distinguish subtotals from null keys."""
    subtotal_flags = {
        "code_departement": "all_departments",
        "annee": "all_years",
        "type_bien_key": "all_types",
    }
    sales = star.sales(*subtotal_flags, "valeur_fonciere", "prix_m2")

    def expand_grouping_sets(df: DataFrame) -> DataFrame:
        # `cube` would do the same expansion, but could not split large subtotal groups to compute their medians.
        for column, flag in subtotal_flags.items():
            df = df.withColumn(flag, expr("explode(array(false, true))"))
            df = df.withColumn(column, expr(f"if({flag}, NULL, {column})"))
        return df

    measure_names = ("sale_count", "total_price", "median_price", "median_prix_m2")
    return measure_overlapping(
        sales,
        list(subtotal_flags),
        expand_grouping_sets,
        [*subtotal_flags.values(), *subtotal_flags],
        *measure_names,
    )


def price_distribution(star: Star) -> DataFrame:
    """Compute exact price percentiles and the mean-to-median ratio by department, year and type."""
    group_cols = ["code_departement", "annee", "type_bien_key"]
    return aggregate(
        drop_null_keys(
            star.sales(*group_cols, "valeur_fonciere"), "code_departement", "annee"
        ),
        group_cols,
        sale_count=count("*"),
        **{
            f"p{percentile}": Quantile("valeur_fonciere", percentile / 100)
            for percentile in PERCENTILES
        },
        mean_price=avg("valeur_fonciere"),
    ).withColumn("mean_to_median", try_divide("mean_price", "p50"))
