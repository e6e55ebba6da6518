"""The size checks by which operators choose between their direct form and their split form."""

from collections.abc import Sequence
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count

from deedmart.session import get_max_broadcast_bytes, get_max_group_rows
from deedmart.storage.files import HadoopFileSystem
from deedmart.storage.scratch import checkpointed


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether all the files that `rows` is computed from are small together. No job is run to find out."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = [
        int(str(scans.apply(number).stats().sizeInBytes()))
        for number in range(scans.size())
    ]
    return bool(rows.inputFiles()) and sum(sizes) <= get_max_broadcast_bytes(
        rows.sparkSession
    )


def fits_one_task(rows: DataFrame) -> bool:
    """Whether the footers of the Parquet files behind `rows` show too few rows to make a large group."""
    paths = [unquote(uri) for uri in rows.inputFiles()]
    if not paths or not all(path.endswith(".parquet") for path in paths):
        return False
    limit = get_max_group_rows(rows.sparkSession)
    totals = accumulate(
        HadoopFileSystem(rows.sparkSession, path).parquet_rows(path) for path in paths
    )
    return all(total <= limit for total in totals)


def find_large_groups(
    rows: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame | None:
    """The groups with more rows than one task should hold, checkpointed with `aggregates`; None without any."""
    if fits_one_task(rows):
        return None
    groups = rows.groupBy(*by).agg(count("*").alias("_rows"), *aggregates)
    large = checkpointed(
        groups.filter(col("_rows") > get_max_group_rows(rows.sparkSession))
    )
    return None if large.isEmpty() else large
