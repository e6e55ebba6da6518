"""Plausibility bounds for the price per m² learned from each local market, instead of fixed nationwide."""

from pyspark.sql import DataFrame

from deedmart.models.rules import DEFAULT_RULES, Rules
from deedmart.models.staging import drop_null_keys
from deedmart.models.star import DerivedStar
from deedmart.operators.clipping import clip_outliers


def adaptive_price_bounds(
    lines: DataFrame, rules: Rules = DEFAULT_RULES, num_stddevs: float = 3.0
) -> DataFrame:
    """Compute price per m² bounds by department and property type using iterative sigma clipping.

    The candidates are the sales that the fact table would contain without its fixed price bounds. A sale is an
    outlier if its log price is more than `num_stddevs` standard deviations from the mean of the remaining log prices.
    """
    group_keys = ["code_departement", "type_bien_key"]
    candidates = DerivedStar(lines, rules.without_price_bounds()).sales(
        *group_keys, "prix_m2"
    )
    bounds = clip_outliers(
        drop_null_keys(candidates, *group_keys), group_keys, "prix_m2", num_stddevs
    )
    return bounds.withColumnsRenamed(
        {"passes": "rounds", "lowest": "lowest_prix_m2", "highest": "highest_prix_m2"}
    )
