"""Checkpoints for a run's intermediate results, written to shared storage to survive executor loss."""

import uuid
from collections.abc import Sequence
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from deedmart.errors import ConfigurationError
from deedmart.session import is_local, get_shuffle_partitions, unless_set
from deedmart.storage.files import TemporaryFolder

CHECKPOINT_DIR = "spark.checkpoint.dir"
WAREHOUSE_DIR = "spark.sql.warehouse.dir"
MAX_BUCKETS = 100_000

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir` or else Spark's warehouse, if every executor can reach that."""
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    warehouse = spark.conf.get(WAREHOUSE_DIR)
    if warehouse.startswith("file:") and not is_local(spark):
        raise ConfigurationError(
            f"Set {CHECKPOINT_DIR} to a folder that every executor can reach"
        )
    return warehouse


@cache
def _get_run_folder(spark: SparkSession, root: str) -> TemporaryFolder:
    return TemporaryFolder(spark, root)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is cleaned up when the application exits."""
    return f"{_get_run_folder(spark, get_shared_root(spark)).path}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` and return a DataFrame over the result, valid until the application exits.

    Parquet is used rather than `DataFrame.checkpoint` because it allows column pruning downstream, and because
    Spark plans later joins from the actual file size instead of an estimate that compounds with each iteration.
    """
    return _materialize_parquet(rows, new_scratch_path(rows.sparkSession, "step"))


def _materialize_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _materialize_bucketed(
    rows: DataFrame, path: str, bucket_cols: Sequence[str]
) -> DataFrame:
    """Write `rows` as bucketed Parquet and read it back.

    Spark only reads bucketing metadata from the catalog, so a table is registered and dropped immediately.
    The returned DataFrame stays bucketed.
    """
    spark = rows.sparkSession
    name = f"deedmart_{uuid.uuid4().hex}"
    rows.write.bucketBy(
        min(get_shuffle_partitions(spark), MAX_BUCKETS), *bucket_cols
    ).saveAsTable(name, "parquet", path=path)
    bucketed_df = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return bucketed_df


class CheckpointScope:
    """Context manager for temporary checkpoints. Any that it still tracks are deleted on exit."""

    def __init__(self, spark: SparkSession):
        self._folder = _get_run_folder(spark, get_shared_root(spark))
        self._names: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._names)

    def store(self, rows: DataFrame, bucket_by: Sequence[str] = ()) -> DataFrame:
        """Materialize `rows` like `checkpointed`, and clean up its shuffle files as soon as it is written.

        The result can be grouped or joined on the `bucket_by` columns without a shuffle.
        """
        name = f"step-{uuid.uuid4().hex}"
        path = f"{self._folder.path}/{name}"
        with unless_set(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
            checkpoint = (
                _materialize_bucketed(rows, path, bucket_by)
                if bucket_by
                else _materialize_parquet(rows, path)
            )
        self._names[checkpoint] = name
        return checkpoint

    def supersede(self, previous_checkpoint: DataFrame, rows: DataFrame) -> DataFrame:
        """Checkpoint the next iteration's result, then release `previous_checkpoint`."""
        checkpoint = self.store(rows)
        self.release(previous_checkpoint)
        return checkpoint

    def keep(self, checkpoint: DataFrame) -> DataFrame:
        """Exclude a checkpoint from cleanup when the scope exits."""
        self._names.pop(checkpoint, None)
        return checkpoint

    def release(self, *dfs: DataFrame) -> None:
        """Delete the checkpoint files of DataFrames returned by `store`. Untracked DataFrames are ignored."""
        for df in dfs:
            if df in self._names:
                self._folder.remove(self._names.pop(df))
