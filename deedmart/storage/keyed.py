"""A merge-on-read table that applies streaming upserts and deletes without a full rewrite per batch."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number

from deedmart.operators.joins import join_groups
from deedmart.storage.table import DEFAULT_PARTITION, Table

DELETED = "deleted"
MAX_PENDING_BATCHES = 16


class KeyedTable:
    """A table with one row per `key`. Change batches are appended as they arrive and compacted periodically."""

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str]):
        self.table = Table(spark, path)
        self.key = list(key)

    def apply(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert rows, or delete those whose optional `deleted` column is true.

        Replaying a batch overwrites its earlier attempt, so writes are idempotent across stream restarts.
        """
        if DELETED not in changes_df.columns:
            changes_df = changes_df.withColumn(DELETED, lit(False))
        partition = f"batch-{batch_id}"
        batch_df = changes_df.withColumn("_batch", lit(batch_id).cast("bigint"))
        version = self.table.draft(batch_df, partition, keep=self.table.current().parts)
        self.table.publish(version)
        if len(version.parts) > MAX_PENDING_BATCHES:
            self.compact()

    def read(self) -> DataFrame:
        """Return the current snapshot, with pending changes merged in."""
        return self._current().drop(DELETED, "_batch")

    def compact(self) -> None:
        """Merge the pending batches into the base partition, so that reads are a plain scan again."""
        self.table.replace(self._current())

    def _current(self) -> DataFrame:
        version = self.table.current()
        read = partial(self.table.read, version=version)
        if version.parts.keys() == {DEFAULT_PARTITION}:
            return read({DEFAULT_PARTITION})
        pending_df = read(version.parts.keys() - {DEFAULT_PARTITION})
        recency_rank = row_number().over(
            Window.partitionBy(*self.key).orderBy(desc("_batch"))
        )
        upserts_df = (
            pending_df.withColumn("_age", recency_rank)
            .filter(f"_age = 1 AND NOT {DELETED}")
            .drop("_age")
        )
        if DEFAULT_PARTITION not in version.parts:
            return upserts_df
        return join_groups(
            read({DEFAULT_PARTITION}),
            pending_df.select(*self.key),
            self.key,
            "left_anti",
        ).unionByName(upserts_df)
