"""Helpers for reading Parquet file streams and running streaming queries over all available data."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from deedmart.session import is_local, create_local_dataframe, unless_set
from deedmart.sources.extracts import RAW_COLUMNS
from deedmart.storage.keyed import KeyedTable

_TEXT_COLUMNS = ", ".join(f"{name} string" for name in RAW_COLUMNS)
LINE_SCHEMA = f"{_TEXT_COLUMNS}, millesime int, loaded_at timestamp"
REVISION_SCHEMA = (
    f"{_TEXT_COLUMNS}, millesime int, published_at timestamp, withdrawn boolean"
)
RECORD_SCHEMA = "row_id bigint, file_id bigint, line_text string"

# With no watermark, per-transfer state grows with the data and must be kept off the JVM heap.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_stream(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read the Parquet files in `folder` and its subfolders as a stream, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available_now(writer: DataStreamWriter, target: str) -> None:
    """Resume from the checkpoint under `target`, process all available data in micro-batches, then stop."""
    query = (
        writer.option("checkpointLocation", f"{target}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_streaming_aggregate(
    updates_df: DataFrame,
    key_cols: Sequence[str],
    target: str,
    transform_batch: Callable[
        [DataFrame, int], DataFrame
    ] = lambda batch_df, batch_id: batch_df,
    large_state: bool = False,
) -> DataFrame:
    """Upsert a streaming aggregation into the keyed table `<target>/table`, and return that table's rows.

    The query runs with `run_available_now`. `transform_batch` converts the groups updated by a micro-batch into
    table changes. Set `large_state` to use the RocksDB state store when the number of groups grows with the data.
    """
    spark = updates_df.sparkSession
    table = KeyedTable(spark, f"{target}/table", key_cols)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(transform_batch(batch_df, batch_id), batch_id)

    conf = dict(ROCKSDB_STATE_STORE_CONF) if large_state else {}
    if is_local(spark):
        # State partitions are never coalesced, and in local mode Spark's default of 200 only adds overhead.
        conf["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with unless_set(spark, conf):
        run_available_now(
            updates_df.writeStream.outputMode("update").foreachBatch(upsert_batch),
            target,
        )
    if not table.table.exists():
        # No data has arrived yet. Create an empty table so that readers still get the expected schema.
        upsert_batch(create_local_dataframe(spark, [], updates_df.schema), -1)
    return table.read()
