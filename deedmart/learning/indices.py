"""Base-100 price indices that, unlike a median, control for changes in the sales mix."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ln

from deedmart.measures.comparisons import BASE_YEAR
from deedmart.models.staging import drop_null_keys
from deedmart.models.star import Star
from deedmart.operators.regression import YearGraph, fit_panel
from deedmart.session import create_local_dataframe


def _log_change_to_index(log_change: float | None) -> float | None:
    return None if log_change is None else 100 * float(np.exp(log_change))


def hedonic_price_index(star: Star, base_year: int = BASE_YEAR) -> DataFrame:
    """Fit a yearly index per property type, controlling for commune and floor area; null where not identifiable."""
    sales = drop_null_keys(star.fact, "date_key", "commune_key").selectExpr(
        "type_bien_key",
        "commune_key",
        "year(date_key) AS annee",
        "ln(prix_m2) AS price",
        "ln(surface_bati) AS area",
    )
    fits = fit_panel(sales, "type_bien_key", "commune_key", "annee", "price", ["area"])
    rows = [
        (
            property_type,
            year,
            count,
            _log_change_to_index(fit.contrast(year, base_year)),
        )
        for property_type, fit in fits.items()
        for year, count in fit.counts.items()
    ]
    schema = "type_bien_key string, annee bigint, sale_count bigint, index_100 double"
    return create_local_dataframe(sales.sparkSession, rows, schema)


def repeat_sales_index(sale_pairs: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Fit a yearly index per property type to the price ratios of `repeat_sales` pairs that span different years.

    The index is null for years not connected to the base year by a chain of resales.
    """
    holding_periods = (
        sale_pairs.groupBy(
            "type_bien_key",
            F.year("previous_date").alias("bought"),
            F.year("date_key").alias("sold"),
        )
        .agg(F.count("*").alias("pairs"), F.sum(ln("price_ratio")).alias("growth"))
        .filter("bought <> sold")
        .collect()
    )
    rows = []
    for property_type in {period.type_bien_key for period in holding_periods}:
        type_periods = [
            period
            for period in holding_periods
            if period.type_bien_key == property_type
        ]
        edges = [(period.bought, period.sold, period.pairs) for period in type_periods]
        graph = YearGraph((year for edge in edges for year in edge[:2]), edges)
        net_log_growth = np.zeros(len(graph.years))
        counts = np.zeros(len(graph.years), dtype=int)
        for period in type_periods:
            year_positions = [graph.place[period.bought], graph.place[period.sold]]
            net_log_growth[year_positions] += (-period.growth, period.growth)
            counts[year_positions] += period.pairs
        log_levels = dict(zip(graph.years, graph.levels(net_log_growth), strict=True))
        for year, count in zip(graph.years, counts.tolist(), strict=True):
            log_change = (
                log_levels[year] - log_levels[base_year]
                if graph.linked(year, base_year)
                else None
            )
            rows.append((property_type, year, count, _log_change_to_index(log_change)))
    schema = "type_bien_key string, annee bigint, pair_count bigint, index_100 double"
    return create_local_dataframe(sale_pairs.sparkSession, rows, schema)
