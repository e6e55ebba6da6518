"""Export the four marts as plain Parquet or CSV directories for BI tools."""

import uuid
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedmart.plans.warehouse import Warehouse
from deedmart.session import run_concurrently, create_local_dataframe
from deedmart.storage.files import HadoopFileSystem

# Standard CSV: quotes are doubled, whitespace is preserved, null is an empty field and the empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
WRITE_OPTIONS = {"parquet": {"compression": "snappy"}, "csv": _CSV_OPTIONS}
# Override `nullValue`: by default the reader would also parse a quoted empty string as null.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\0"},
}


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read an exported mart with the given schema, including its subdirectories."""
    return spark.read.options(**_READ_OPTIONS[file_format]).load(
        path, file_format, schema, recursiveFileLookup=True
    )


def export_star(
    warehouse: Warehouse, export_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Write each mart to `<export_dir>/<mart>` and report its row count, size and CSV header from the written files.

    All four marts are first staged under `<export_dir>.history`, which also archives the replaced exports. The fact
    table is moved out first and moved in last, so an interrupted run never leaves mixed editions, and the export is
    complete if and only if it contains the fact table.
    """
    spark = warehouse.spark
    fs = HadoopFileSystem(warehouse.spark, export_dir)
    marts = warehouse.star().marts
    run_dir = f"{fs.absolute(export_dir)}.history/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"

    def write_mart(name: str) -> None:
        marts[name].write.options(**WRITE_OPTIONS[file_format]).save(
            f"{run_dir}/new/{name}", file_format
        )

    def collect_export_stats(name: str) -> tuple[str, str | None, int, int]:
        mart_dir = f"{export_dir}/{name}"
        part_files = fs.entries(mart_dir, "part-*")
        header = fs.first_line(part_files[0].path) if file_format == "csv" else None
        row_count = read_export(
            spark, mart_dir, file_format, marts[name].schema
        ).count()
        return name, header, row_count, sum(entry.size for entry in part_files)

    run_concurrently(spark, *[partial(write_mart, name) for name in marts])
    for name in marts:
        if fs.exists(f"{export_dir}/{name}"):
            fs.move(f"{export_dir}/{name}", f"{run_dir}/replaced/{name}")
    for name in reversed(marts):
        fs.move(f"{run_dir}/new/{name}", f"{export_dir}/{name}")
    manifest = run_concurrently(
        spark, *[partial(collect_export_stats, name) for name in marts]
    )
    report = create_local_dataframe(
        spark,
        manifest,
        "table_name string, header string, row_count bigint, size_bytes bigint",
    )
    return report if file_format == "csv" else report.drop("header")
