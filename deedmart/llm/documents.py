"""Helpers for document DataFrames, which have `doc_id`, `text` and any number of other columns."""

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    row_number,
    struct,
    xxhash64,
)

from deedmart.operators.sizing import fits_broadcast


def temp_column_name(prefix: str) -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"{prefix}_{uuid.uuid4().int}"


def quoted_columns(docs: DataFrame) -> list[str]:
    """Return backtick-quoted column names, which are safe to select even if they contain special characters."""
    return [f"`{name.replace('`', '``')}`" for name in docs.columns]


def select_original_columns(original: DataFrame, result: DataFrame) -> DataFrame:
    """Select the columns of `original` from `result`, in their original order."""
    return result.select(*quoted_columns(original))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id`, keeping the row whose text sorts first. Rows with a null id are all kept.

    The duplicate check reads only the ids, so text is not shuffled in the common case of no duplicates.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    rank_col = temp_column_name("place")
    window = Window.partitionBy("doc_id").orderBy(
        asc_nulls_last("text"), xxhash64(struct("*").cast("string"))
    )
    deduped = (
        docs_with_id.withColumn(rank_col, row_number().over(window))
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )
    return deduped.union(docs.filter("doc_id IS NULL"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if a materialized DataFrame's files fit the session's limit; otherwise joins shuffle it."""
    return broadcast(df) if fits_broadcast(df) else df
