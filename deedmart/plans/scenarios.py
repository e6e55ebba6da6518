"""What-if analysis: rebuild the fact table for any number of rule sets in a single pass over the lines."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    nanvl,
    sequence,
    when,
)

from deedmart.errors import CheckFailedError
from deedmart.models.fact import (
    FACT_COLUMNS,
    filter_dwellings,
    single_dwelling_to_sale,
    build_fact_rows,
)
from deedmart.models.rules import DEFAULT_RULES, THRESHOLDS, Rules
from deedmart.operators.joins import join_lookup
from deedmart.operators.ordering import first_with_runner_up
from deedmart.operators.quantiles import aggregate, median
from deedmart.quality.checks import check_bounds
from deedmart.storage.scratch import checkpointed
from deedmart.storage.table import MAX_OPEN_PARTITIONS, Table

# Prices per square metre are bucketed into log2 bands. The last band covers all prices from about one million up.
MAX_PRICE_BAND = 20


def _price_band(unit_price_col: str) -> Column:
    return floor(
        log2(least(greatest(unit_price_col, lit(1.0)), lit(2.0**MAX_PRICE_BAND)))
    )


def _normalize_rule_sets(rule_sets: DataFrame, defaults: Rules) -> DataFrame:
    """Fill null and NaN thresholds with defaults and add `fact_id`, the lowest rule set ID with the same thresholds."""
    thresholds = {name: lit(float(getattr(defaults, name))) for name in THRESHOLDS}
    filled = rule_sets.select("rule_set_id", *THRESHOLDS).withColumns(
        {
            name: coalesce(nanvl(name, default), default)
            for name, default in thresholds.items()
        }
    )
    return filled.join(
        filled.groupBy(*THRESHOLDS).agg(F.min("rule_set_id").alias("fact_id")),
        list(THRESHOLDS),
    )


def _build_candidate_sales(lines: DataFrame, relaxed_rules: Rules) -> DataFrame:
    """Build a fact row from each transfer's largest dwelling, with the second-largest area as `runner_up`."""
    dwellings = filter_dwellings(lines, relaxed_rules)
    largest_dwellings = first_with_runner_up(
        dwellings, ["id_mutation"], "surface_reelle_bati", descending=True
    )
    return build_fact_rows(
        single_dwelling_to_sale(largest_dwellings), relaxed_rules, carry=["runner_up"]
    )


def _is_sale(rules: Rules) -> Column:
    """Match candidates with a plausible unit price where only the largest dwelling exceeds the minimum area."""
    has_second_dwelling = (col("runner_up") > rules.surface_bati_min).eqNullSafe(True)
    return (
        (col("surface_bati") > rules.surface_bati_min)
        & ~has_second_dwelling
        & rules.has_plausible_unit_price()
    )


def _min_max(column: str) -> Column:
    """Aggregate to `[min, max]`, treating null as lowest. A bounds check on these two values covers all rows."""
    return array(when(count(column) == count("*"), F.min(column)), F.max(column))


def rebuild_with_rules(
    lines: DataFrame,
    rule_sets: DataFrame,
    fact_table: Table,
    index_table: Table,
    defaults: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write each rule set's sales to a partition of `fact_table` and compare them with the sales under `defaults`.

    Identical rule sets share a partition, recorded as `fact_id` in `index_table`. A candidate sale is joined only to
    the distinct rule sets whose price range overlaps its band, so a rule set with reversed bounds matches nothing.
    """
    defaults.require_single_dwelling()
    index_draft = index_table.draft(_normalize_rule_sets(rule_sets, defaults))
    normalized_rules = index_table.read(version=index_draft)
    distinct_rules = normalized_rules.filter(
        "rule_set_id = fact_id AND prix_m2_min <= prix_m2_max"
    ).drop("rule_set_id")
    bands = sequence(_price_band("prix_m2_min"), _price_band("prix_m2_max"))
    rules_by_band = checkpointed(distinct_rules.withColumn("band", explode(bands)))
    # Use columns as thresholds so that each row is evaluated against the rule set it is joined to.
    row_rules = replace(defaults, **{name: col(name) for name in THRESHOLDS})

    min_area_expr = least(F.min("surface_bati_min"), lit(defaults.surface_bati_min))
    min_area, partition_count = distinct_rules.agg(min_area_expr, count("*")).first()
    relaxed_rules = replace(defaults.without_price_bounds(), surface_bati_min=min_area)
    candidates = checkpointed(
        _build_candidate_sales(lines, relaxed_rules).withColumn(
            "in_default", _is_sale(defaults)
        )
    )
    sales = (
        join_lookup(
            candidates.withColumn("band", _price_band("prix_m2")),
            rules_by_band,
            ["band"],
        )
        .filter(_is_sale(row_rules))
        .select("fact_id", *FACT_COLUMNS, "in_default")
    )
    # With few partitions, write without an extra shuffle. With many, rebalance first to avoid small files.
    fact_draft = fact_table.draft(
        (
            sales
            if partition_count <= MAX_OPEN_PARTITIONS
            else sales.hint("rebalance", "fact_id")
        ),
        col("fact_id"),
    )

    metrics = aggregate(
        fact_table.read(version=fact_draft),
        ["fact_id"],
        len(fact_draft.parts),
        sale_count=count("*"),
        shared=count_if("in_default"),
        total_price=F.sum("valeur_fonciere"),
        median_prix_m2=median("prix_m2"),
        extreme_prices=_min_max("prix_m2"),
    )
    metrics = checkpointed(metrics)
    extreme_prices = metrics.select(
        "fact_id", explode("extreme_prices").alias("prix_m2")
    )
    if not check_bounds(
        join_lookup(extreme_prices, distinct_rules, ["fact_id"]), row_rules
    ).isEmpty():
        raise CheckFailedError("A rebuilt fact has prices outside its own bounds")
    fact_table.publish(fact_draft)
    index_table.publish(index_draft)

    return (
        normalized_rules.join(metrics, "fact_id", "left")
        .fillna(0, ["sale_count", "shared"])
        .withColumn("default_sales", candidates.agg(count_if("in_default")).scalar())
        .selectExpr(
            "rule_set_id",
            "sale_count",
            "sale_count - shared AS gained",
            "default_sales - shared AS lost",
            "total_price",
            "median_prix_m2",
        )
    )
