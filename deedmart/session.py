"""Spark session setup, group and broadcast size limits, and session utilities."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_GROUP_ROWS = "spark.deedmart.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.deedmart.maxBroadcastBytes"
ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reports share most of their generated code, so size the codegen cache to avoid recompiling it.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Recording a Python call site for every column expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and cluster sizing come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName("deedmart")
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def unless_set(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings`, skipping keys that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_arrow_batches(spark: SparkSession, max_bytes: int = 2_000_000) -> None:
    """Limit Arrow batches sent to Python to about `max_bytes`, unless a limit is already configured.

    Each task holds several off-heap copies of a batch, and JVM threads retain that memory after it is freed.
    The setting is not restored, because DataFrames are evaluated lazily.
    """
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, str(max_bytes))


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that a single task may hold. Larger groups are split."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "100000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum on-disk size of a lookup table that can be broadcast."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(10 * 1024 * 1024)))


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(inherit_job_group(job)) for job in jobs]
        return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from in-memory rows. Unlike a list, an Arrow table gives Spark size statistics."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
