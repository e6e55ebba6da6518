"""Named queries that train models on the raw lines in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession

from deedmart.datasets import (
    build_derived_star,
    output_path,
    read_raw_lines,
    staged_lines,
)
from deedmart.learning import bounds, bundles, forecast, indices, segments, valuation
from deedmart.reports.links import repeat_sales
from deedmart.storage.table import Table

logger = logging.getLogger(__name__)


def hedonic_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a price index that controls for location and size."""
    return indices.hedonic_price_index(build_derived_star(spark, data_dir))


def repeat_sales_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a price index on dwellings that were sold more than once."""
    return indices.repeat_sales_index(repeat_sales(read_raw_lines(spark, data_dir)))


def adaptive_price_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive local bounds for the price per m² by iteratively trimming outliers."""
    return bounds.adaptive_price_bounds(staged_lines(spark, data_dir))


def estimate_sale_prices(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the latest year's sale prices from earlier sales. Store and log the model and baseline errors."""
    scores_table, errors_table = (
        Table(spark, output_path(spark, output, name))
        for name in ("valuations", "valuation_errors")
    )
    scored = scores_table.replace(
        valuation.score_latest_year(build_derived_star(spark, data_dir))
    )
    metrics = errors_table.replace(valuation.valuation_errors(scored)).first()
    logger.info("Median relative error on %s sales: model %s, baseline %s", *metrics)
    return scored.drop("baseline_price")


def split_bundled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each bundled transfer's price among its dwellings and outbuildings."""
    return bundles.split_bundled_prices(read_raw_lines(spark, data_dir))


def commune_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster communes into four segments by price level, dwelling size and share of houses."""
    return segments.segment_communes(
        segments.commune_profiles(build_derived_star(spark, data_dir))
    )


def forecast_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each department's next six months of sales, with a backtest on the last six."""
    return forecast.forecast_monthly_sales(build_derived_star(spark, data_dir))
