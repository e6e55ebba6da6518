"""The six base measures, which depend only on the filtered sales.

Prices are heavily right-skewed, so the market is described by medians. Medians cannot be rolled up, so every
aggregation level is computed from the individual sales.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from deedmart.operators.quantiles import (
    Quantile,
    aggregate,
    aggregate_overlapping,
    median,
)

MIN_RELIABLE_SALES = 30
BASE_MEASURES = (
    "sale_count",
    "total_price",
    "median_price",
    "median_prix_m2",
    "median_area",
    "reliable_prix_m2",
)
_MASKED_MEASURE = "reliable_prix_m2"

# Maps each filter column to a required value or a list of allowed values.
Filters = Mapping[str, Any]


def apply_filters(sales: DataFrame, filters: Filters | None) -> DataFrame:
    """Return the sales that match every filter. Null values never match."""
    for column, allowed in (filters or {}).items():
        sales = sales.filter(
            col(column).isin(list(allowed) if isinstance(allowed, tuple) else allowed)
        )
    return sales


def reliable_median(min_sales: int = MIN_RELIABLE_SALES) -> Column:
    """Return the median price per m², or null for groups with fewer than `min_sales` sales."""
    return F.expr(
        f"if(sale_count >= {min_sales}, median_prix_m2, NULL) AS reliable_prix_m2"
    )


def _required_aggregates(measure_names: Sequence[str]) -> dict[str, Column | Quantile]:
    """Return the aggregate expressions needed to compute the named measures."""
    required = (
        {*measure_names, "sale_count", "median_prix_m2"}
        if _MASKED_MEASURE in measure_names
        else set(measure_names)
    )
    aggregates = {
        "sale_count": count("*"),
        "total_price": F.sum("valeur_fonciere"),
        "median_price": median("valeur_fonciere"),
        "median_prix_m2": median("prix_m2"),
        "median_area": median("surface_bati"),
    }
    return {name: expr for name, expr in aggregates.items() if name in required}


def measure(
    sales: DataFrame,
    group_cols: Sequence[str],
    *measure_names: str,
    min_sales: int = MIN_RELIABLE_SALES,
) -> DataFrame:
    """Compute the named `BASE_MEASURES` for each non-empty group of a denormalized `Star.sales` DataFrame."""
    aggregated_df = aggregate(sales, group_cols, **_required_aggregates(measure_names))
    return aggregated_df.select(
        *group_cols,
        *[
            reliable_median(min_sales) if name == _MASKED_MEASURE else name
            for name in measure_names
        ],
    )


def measure_overlapping(
    sales: DataFrame,
    cell_cols: Sequence[str],
    expand: Callable[[DataFrame], DataFrame],
    group_cols: Sequence[str],
    *measure_names: str,
) -> DataFrame:
    """Like `measure`, for overlapping groups such as subtotals and trailing periods. See `aggregate_overlapping`."""
    aggregated_df = aggregate_overlapping(
        sales, cell_cols, expand, group_cols, **_required_aggregates(measure_names)
    )
    return aggregated_df.select(
        *group_cols,
        *[
            reliable_median() if name == _MASKED_MEASURE else name
            for name in measure_names
        ],
    )
