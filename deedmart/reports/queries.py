"""Entry points that compute each report from the raw lines in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from deedmart.datasets import (
    build_derived_star,
    output_path,
    read_raw_lines,
    read_table,
    staged_lines,
)
from deedmart.models.queries import commune_successors
from deedmart.reports import (
    approximate,
    decomposition,
    geography,
    links,
    overview,
    transfers,
    trends,
    typology,
)
from deedmart.storage.scratch import checkpointed
from deedmart.storage.table import Table


def median_by_year_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median price per m² and sale count by year and property type."""
    return overview.median_by_year_type(build_derived_star(spark, data_dir))


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the yearly overview KPIs: sale count, median price per m² and year-over-year change."""
    return overview.overview_kpis(build_derived_star(spark, data_dir))


def index_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly base-100 price index for houses and flats."""
    return overview.index_by_type(build_derived_star(spark, data_dir))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales per calendar month."""
    return overview.monthly_sales(build_derived_star(spark, data_dir))


def seasonality_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by month of year and property type."""
    return overview.seasonality_by_type(build_derived_star(spark, data_dir))


def market_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the base measures by commune, year and property type."""
    return overview.market_measures(build_derived_star(spark, data_dir))


def measures_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by department, year and type with all subtotals."""
    return overview.measures_with_totals(build_derived_star(spark, data_dir))


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the price distribution by department, year and type."""
    return overview.price_distribution(build_derived_star(spark, data_dir))


def monthly_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each month with the same month a year earlier."""
    return trends.monthly_year_over_year(build_derived_star(spark, data_dir))


def commune_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commune's year-over-year change in median price per m²."""
    return trends.commune_year_over_year(build_derived_star(spark, data_dir))


def daily_prior_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day with the same date a year earlier."""
    return trends.daily_prior_year(build_derived_star(spark, data_dir))


def commune_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each commune's prices to 100 in the base year."""
    return trends.commune_price_index(build_derived_star(spark, data_dir))


def year_to_date_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's year-to-date measures, with prior-year comparisons."""
    return trends.year_to_date_measures(build_derived_star(spark, data_dir))


def rolling_year_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's rolling 12-month median price per m²."""
    return trends.rolling_year_median(build_derived_star(spark, data_dir))


def market_peak_and_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each department's price peak and subsequent drawdown."""
    return trends.market_peak_and_fall(rolling_year_median(spark, data_dir))


def price_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each department's year-over-year change in median price into price and mix effects."""
    return decomposition.price_change_decomposition(build_derived_star(spark, data_dir))


def top_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most expensive communes, grouped by name, with at least 50 sales."""
    return geography.top_communes(build_derived_star(spark, data_dir))


def commune_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten most expensive and ten least expensive communes."""
    return geography.commune_extremes(build_derived_star(spark, data_dir))


def commune_gap_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return map data for each commune's price gap relative to the overall market."""
    return geography.commune_gap_map(build_derived_star(spark, data_dir))


def median_confidence_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% confidence interval for each commune's median price per m²."""
    return geography.median_confidence_intervals(build_derived_star(spark, data_dir))


def gap_to_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each commune's price gap relative to its department."""
    return geography.gap_to_department(build_derived_star(spark, data_dir))


def region_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each department within its region."""
    departments = read_table(spark, data_dir, "departments")
    return geography.region_comparison(build_derived_star(spark, data_dir), departments)


def constant_boundary_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate yearly prices using current commune boundaries."""
    successors = checkpointed(commune_successors(spark, data_dir))
    return geography.constant_boundary_prices(
        build_derived_star(spark, data_dir), successors
    )


def type_by_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate median price per m² by room count and property type."""
    return typology.type_by_rooms(build_derived_star(spark, data_dir))


def area_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the floor area distribution for houses and flats."""
    return typology.area_distribution(build_derived_star(spark, data_dir))


def house_share_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of each commune's sales that are houses."""
    return typology.house_share_by_commune(build_derived_star(spark, data_dir))


def annex_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how outbuildings and commercial premises affect a dwelling's price per m²."""
    return typology.annex_effect(staged_lines(spark, data_dir))


def nature_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transfer type's share of the yearly transfer count and value."""
    return transfers.nature_shares(staged_lines(spark, data_dir))


def overstatement_by_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much a line-level price sum overstates the total, grouped by lines per transfer."""
    return transfers.overstatement_by_line_count(staged_lines(spark, data_dir))


def figures_as_of_each_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time headline measures as of the end of each load month."""
    return transfers.figures_as_of_each_load(read_raw_lines(spark, data_dir))


def repeat_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair successive sales of the same dwelling."""
    return links.repeat_sales(read_raw_lines(spark, data_dir))


def nearest_comparables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest recent sales of the same type for every sale."""
    return links.nearest_comparables(build_derived_star(spark, data_dir))


def parcel_linked_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the transfers linked through shared parcels."""
    return links.parcel_linked_transfers(read_raw_lines(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of price per m² in a single pass."""
    return approximate.approx_price_quantiles(build_derived_star(spark, data_dir))


def approx_medians_from_summaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly price summaries, then estimate medians at a coarser grain using only those summaries."""
    table = Table(spark, output_path(spark, output, "price_summaries"))
    summaries = table.replace(
        approximate.price_summaries(build_derived_star(spark, data_dir))
    )
    return approximate.medians_from_summaries(summaries)
