"""Pair each document with the next one by id, without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    get,
    lead,
    lit,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)

from deedmart.llm.columns import (
    MIN_LONG,
    bisect_by_predicate,
    long_array,
    text_or_empty,
)
from deedmart.session import get_shuffle_partitions

ARCS_PER_TASK = 8


def build_id_ring(docs: DataFrame) -> DataFrame:
    """Range-partition the ring of ascending ids, nulls first, into arcs: (`doc_id`, `text`, `arc`, `lent`, `tie`).

    The first document of each arc is copied to the end of the previous arc and flagged as `lent`. Drop these
    copies after the last call to `lead_in_ring`.
    """
    sort_key = coalesce(col("doc_id").cast("bigint"), lit(MIN_LONG))
    num_arcs = ARCS_PER_TASK * get_shuffle_partitions(docs.sparkSession)
    probabilities = expr(
        f"array({', '.join(f'{i / num_arcs}d' for i in range(num_arcs))})"
    )
    min_id, quantiles = docs.agg(
        F.min(sort_key), percentile_approx(sort_key, probabilities, 4 * num_arcs)
    ).first()
    starts = sorted({min_id, *quantiles}) if quantiles else [MIN_LONG]

    base_arc = col("own_arc")
    start_ids = long_array(starts)
    copy_flags = when(
        sort_key == get(start_ids, base_arc), lit([False, True])
    ).otherwise(lit([False]))
    return (
        docs.select("doc_id", text_or_empty())
        .withColumn(
            "own_arc",
            bisect_by_predicate(
                lambda arc: get(start_ids, arc) <= sort_key, len(starts)
            )
            - 1,
        )
        .withColumn("lent", explode(copy_flags))
        .select(
            "doc_id",
            "text",
            pmod(base_arc - col("lent").cast("int"), len(starts)).alias("arc"),
            "lent",
        )
        .withColumn("tie", xxhash64("text"))
    )


def lead_in_ring(column: str) -> Column:
    """Return `column` from the next document in a `build_id_ring` result. Ties on id are broken by text hash."""
    return lead(column).over(Window.partitionBy("arc").orderBy("lent", "doc_id", "tie"))
