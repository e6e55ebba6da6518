"""Approximate aggregates match the exact results within their stated error bounds."""

import math
from collections import defaultdict

from deedmart.definitions import sql_definition
from deedmart.quality.queries import approx_volume_profile
from deedmart.reports.approximate import medians_from_summaries
from deedmart.reports.queries import (
    approx_medians_from_summaries,
    approx_price_quantiles,
)
from deedmart.storage.table import Table
from tests.comparison import run_sql


def get_sorted_prices(data_dir, get_group_keys):
    prices = defaultdict(list)
    for sale in run_sql(sql_definition("flat_sales"), data_dir).to_pylist():
        for group in get_group_keys(**sale) if sale["annee"] else ():
            prices[group].append(sale["prix_m2"])
    return {group: sorted(values) for group, values in prices.items()}


def get_quantile_bounds(values, quantile, rank_error):
    """Return the values at the lowest and highest ranks allowed for a quantile estimate."""
    ranks = (
        math.floor((quantile - rank_error) * len(values)),
        math.ceil((quantile + rank_error) * len(values) + 1),
    )
    return [values[min(max(rank, 1), len(values)) - 1] for rank in ranks]


def test_distinct_counts_are_within_three_percent(spark, data_dir):
    query = """select millesime, count(*), count(distinct id_mutation), count(distinct id_parcelle)
                   from mutation_lines group by rollup (millesime)"""
    exact_counts = {
        year: counts
        for year, *counts in map(dict.values, run_sql(query, data_dir).to_pylist())
    }
    for year, lines, transfers, parcels, ratio in approx_volume_profile(
        spark, data_dir
    ).collect():
        exact_lines, exact_transfers, exact_parcels = exact_counts.pop(year)
        assert (lines, ratio) == (exact_lines, lines / transfers)
        assert math.isclose(transfers, exact_transfers, rel_tol=0.03)
        assert math.isclose(parcels, exact_parcels, rel_tol=0.03)
    assert not exact_counts
