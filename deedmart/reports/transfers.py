"""Transfer-level reports covering records excluded from the sales fact table, and its load history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, try_divide

from deedmart.functions.calendar import month_number, utc_day, year_month
from deedmart.measures.base import measure_overlapping
from deedmart.models.fact import (
    filter_dwellings,
    single_dwelling_to_sale,
    build_fact_rows,
)
from deedmart.models.rules import DEFAULT_RULES, Rules
from deedmart.models.staging import drop_null_keys, stage_lines
from deedmart.models.star import with_attributes
from deedmart.operators.ordering import first_with_runner_up
from deedmart.session import run_concurrently
from deedmart.storage.scratch import checkpointed


def nature_shares(lines: DataFrame) -> DataFrame:
    """Compute yearly counts, values and shares by transfer type, showing what the market-sale rule excludes."""
    transfers = lines.groupBy("id_mutation").agg(
        expr("bigint(year(min(date_mutation))) AS annee"),
        F.min("nature_mutation").alias("nature_mutation"),
        F.max("valeur_fonciere").alias("price"),
    )
    totals = transfers.groupBy("annee", "nature_mutation").agg(
        count("*").alias("transfer_count"),
        expr("sum(greatest(price, 0d)) AS total_price"),
    )
    year_window = Window.partitionBy("annee")
    return totals.select(
        "*",
        try_divide("transfer_count", F.sum("transfer_count").over(year_window)).alias(
            "count_share"
        ),
        try_divide("total_price", F.sum("total_price").over(year_window)).alias(
            "value_share"
        ),
    )


def overstatement_by_line_count(lines: DataFrame) -> DataFrame:
    """Measure how much a line-level price sum overstates the total, grouped by lines per transfer."""
    transfers = lines.groupBy("id_mutation").agg(
        count("*").alias("line_count"),
        F.sum("valeur_fonciere").alias("naive"),
        F.max("valeur_fonciere").alias("once"),
    )
    totals = transfers.groupBy("line_count").agg(
        count("*").alias("transfer_count"),
        F.sum("naive").alias("naive_total"),
        F.sum("once").alias("once_total"),
    )
    return totals.withColumn(
        "overstatement_factor", try_divide("naive_total", "once_total")
    )


def figures_as_of_each_load(
    raw_lines: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute point-in-time headline measures as of the end of each month in which lines were loaded.

    A sale is valid from the load of its first dwelling line until the load of a second one. These validity
    intervals are derived in a single pass, which avoids rebuilding the fact table for each load.
    """
    rules.require_single_dwelling()
    group_cols = ["annee", "type_bien_key"]
    with_load_month = raw_lines.withColumn("month", month_number(utc_day("loaded_at")))
    dwellings = filter_dwellings(stage_lines(with_load_month, carry=["month"]), rules)
    first_lines = single_dwelling_to_sale(
        first_with_runner_up(dwellings, ["id_mutation"], "month")
    )
    dated_sales = drop_null_keys(
        build_fact_rows(first_lines, rules, carry=["month", "runner_up"]), "date_key"
    )
    sales, load_months = run_concurrently(
        raw_lines.sparkSession,
        lambda: checkpointed(
            with_attributes(dated_sales, group_cols).select(
                *group_cols, "prix_m2", "month", "runner_up"
            )
        ),
        lambda: [
            row.month for row in with_load_month.select("month").distinct().collect()
        ],
    )

    def expand_to_snapshots(df: DataFrame) -> DataFrame:
        valid_loads_expr = "filter(loads, load -> month <= load AND (runner_up IS NULL OR load < runner_up))"
        with_loads = df.withColumn("loads", lit(load_months).cast("array<int>"))
        return with_loads.withColumn(
            "load", expr(f"explode({valid_loads_expr})")
        ).withColumn("load_month", year_month("load"))

    grain_cols = [*group_cols, "month", "runner_up"]
    return measure_overlapping(
        sales,
        grain_cols,
        expand_to_snapshots,
        ["load_month", *group_cols],
        "sale_count",
        "median_prix_m2",
    )
