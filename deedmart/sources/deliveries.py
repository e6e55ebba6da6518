"""Delivered extracts, found either as gzip files in a landing folder or recorded in two tables."""

import hashlib
import math
import re
from abc import ABC, abstractmethod
from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property, partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, timestamp_millis, unix_micros

from deedmart.errors import MissingInputError, StorageError
from deedmart.operators.joins import join_lookup
from deedmart.session import create_local_dataframe, get_shuffle_partitions
from deedmart.sources.extracts import (
    NAME_PATTERN,
    filter_valid_records,
    classify_deliveries,
    parse_records,
)
from deedmart.storage.files import FileEntry, HadoopFileSystem
from deedmart.storage.scratch import checkpointed

# Keep consecutive lines in the same block, because a transfer's lines compress well when adjacent.
LINES_PER_DEAL = 10_000
# Listing reads only the first line of each file, which is latency-bound on an object store.
HEADER_READER_THREADS = 8


@dataclass(frozen=True, order=True)
class Delivery:
    """A single delivery of an extract. Instances sort by received time."""

    received_us: int
    file_id: int
    file_name: str


class Deliveries(ABC):
    """Base class for reading delivered files. `log` holds one classified row per file."""

    def __init__(self, log: DataFrame):
        self.spark = log.sparkSession
        self.log = classify_deliveries(log)

    @abstractmethod
    def records(
        self, deliveries: Collection[Delivery], clustered: bool = False
    ) -> DataFrame:
        """Return the (file_id, line_text) records of `deliveries`. Pass at most one delivery per extract.

        If `clustered` is true, each partition holds rows from only a few files, which suits writes partitioned by extract.
        """

    @cached_property
    def _arrivals(self) -> list[tuple[Delivery, Delivery]]:
        sort_key = struct(unix_micros("received_at"), "file_id", "file_name")
        valid_deliveries = self.log.filter("status IN ('loaded', 'already_present')")
        first_and_latest = valid_deliveries.groupBy("file_name").agg(
            F.min(sort_key), F.max(sort_key)
        )
        return [
            (Delivery(*first), Delivery(*latest))
            for _, first, latest in first_and_latest.collect()
        ]

    def first(self) -> dict[str, Delivery]:
        """Return the first valid delivery for each department and year, keyed by file name."""
        return {first.file_name: first for first, _ in self._arrivals}

    def latest(self) -> dict[str, Delivery]:
        """Return the latest valid delivery for each department and year, keyed by file name."""
        return {latest.file_name: latest for _, latest in self._arrivals}

    def extract_names(self) -> set[str]:
        return set(self.first())

    def parse(
        self, deliveries: Collection[Delivery], clustered: bool = False
    ) -> DataFrame:
        """Parse the given deliveries, returning both valid and rejected records."""
        return parse_records(self.records(deliveries, clustered), self.log)

    def lines(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read raw lines from only the named extracts (all by default), aligned by column name."""
        first_deliveries = self.first()
        if names is None and not first_deliveries:
            raise MissingInputError("No extract has been delivered")
        return filter_valid_records(
            self.parse(
                [
                    first_deliveries[name]
                    for name in (first_deliveries if names is None else names)
                ]
            )
        )


class RecordedDeliveries(Deliveries):
    """Deliveries backed by a file metadata table, including headers, and a records table."""

    def __init__(self, files: DataFrame, rows: DataFrame):
        super().__init__(files)
        self._rows = rows

    def records(
        self, deliveries: Collection[Delivery], clustered: bool = False
    ) -> DataFrame:
        records = self._rows.filter(_file_id_predicate(deliveries)).select(
            "file_id", "line_text"
        )
        if not clustered:
            return records
        row_counts = dict(records.groupBy("file_id").count().collect())
        return _spread(
            records.withColumn("block", expr(_block_id_expr(self.spark, row_counts)))
        ).drop("block")


class LandingFolder(Deliveries):
    """Gzip CSV files in a folder or its direct subfolders, using modification time as the received time.

    Subfolders allow redelivery of the same file name. If a `file_id=<number>` subfolder contains a single file,
    that file uses the given ID. Other IDs are hashed from the file's path, size and modification time.
    """

    def __init__(self, spark: SparkSession, path: str):
        fs = HadoopFileSystem(spark, path)
        entries = [
            entry for pattern in ("*", "*/*") for entry in fs.entries(path, pattern)
        ]
        self._entries = _index_by_file_id(
            [entry for entry in entries if not entry.is_folder]
        )
        with ThreadPoolExecutor(HEADER_READER_THREADS) as pool:
            headers = pool.map(partial(_read_header, fs), self._entries.values())
        listing = [
            (file_id, entry.name, entry.modified_ms, header)
            for (file_id, entry), header in zip(
                self._entries.items(), headers, strict=True
            )
        ]
        listing_df = create_local_dataframe(
            spark,
            listing,
            "file_id bigint, file_name string, modified_ms bigint, first_line string",
        )
        super().__init__(
            listing_df.withColumns(
                {
                    "received_at": timestamp_millis("modified_ms"),
                    "header_line": expr(_strip_carriage_return("first_line")),
                }
            )
        )

    def records(
        self, deliveries: Collection[Delivery], clustered: bool = False
    ) -> DataFrame:
        """Return records, always clustered. Gzip is not splittable, so checkpoint to Parquet for parallel reads."""
        if not deliveries:
            return create_local_dataframe(
                self.spark, [], "file_id bigint, line_text string"
            )
        text_df = self.spark.read.text(
            [self._entries[delivery.file_id].path for delivery in deliveries],
            lineSep="\n",
        )
        numbered_lines = text_df.selectExpr(
            "value", "_metadata.file_name", "monotonically_increasing_id() AS place"
        )
        decompressed = checkpointed(numbered_lines)
        file_metadata = self.log.select("file_id", "file_name", "first_line").filter(
            _file_id_predicate(deliveries)
        )
        headers = (
            decompressed.groupBy("file_name")
            .agg(F.min("place").alias("header_place"))
            .join(file_metadata, "file_name")
        )
        data_lines = join_lookup(
            decompressed, checkpointed(headers), ["file_name"]
        ).filter("place > header_place")
        return data_lines.selectExpr(
            "file_id", f"{_strip_carriage_return('value')} AS line_text"
        )


def _strip_carriage_return(text: str) -> str:
    """Build a SQL expression that strips trailing carriage returns if the file's first line ends in CRLF."""
    return rf"if(endswith(first_line, '\r'), trim(TRAILING '\r' FROM {text}), {text})"


def _file_id_predicate(deliveries: Collection[Delivery]) -> str:
    return "file_id IN ({})".format(
        ", ".join(str(delivery.file_id) for delivery in deliveries) or "NULL"
    )


def _block_id_expr(spark: SparkSession, sizes: Mapping[int, int]) -> str:
    """Build SQL for round-robin block IDs, with each file's block count proportional to its row count in `sizes`."""
    rows_per_task = sum(sizes.values()) / get_shuffle_partitions(spark)
    large_file_entries = ", ".join(
        f"{file_id}L, {math.ceil(size / rows_per_task)}"
        for file_id, size in sizes.items()
        if size > rows_per_task
    )
    block_count_expr = (
        f"coalesce(map({large_file_entries})[file_id], 1)"
        if large_file_entries
        else "1"
    )
    return f"monotonically_increasing_id() div {LINES_PER_DEAL} % {block_count_expr}"


def _spread(df: DataFrame) -> DataFrame:
    """Repartition by file and block, so large files span several partitions and small files stay in one."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), "file_id", "block")


def _index_by_file_id(entries: Collection[FileEntry]) -> dict[int, FileEntry]:
    files_per_folder = Counter(entry.folder for entry in entries)

    def get_file_id(entry: FileEntry) -> int:
        if files_per_folder[entry.folder] == 1 and (
            id_match := re.search(r"/file_id=(0|-?[1-9][0-9]*)$", entry.folder)
        ):
            return int(id_match.group(1))
        fingerprint = f"{entry.path} {entry.size} {entry.modified_ms}"
        return int.from_bytes(
            hashlib.blake2b(fingerprint.encode(), digest_size=7).digest(), "big"
        )

    return {get_file_id(entry): entry for entry in entries}


def _read_header(files: HadoopFileSystem, entry: FileEntry) -> str | None:
    if not entry.size or not re.fullmatch(NAME_PATTERN, entry.name):
        return None
    try:
        return files.first_line(entry.path)
    except Py4JJavaError as error:
        raise StorageError(
            f"Could not read {entry.path}: {error.java_exception.getMessage()}"
        ) from error
