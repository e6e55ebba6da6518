"""Versioned Parquet tables with atomic commits, so an interrupted job never exposes a partial write.

Spark writes the rows to a new folder. A small JSON manifest, created last, lists the folders that make up the
table. Existing folders are immutable, so a job can read a table while it writes the next version.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedmart.errors import MissingInputError
from deedmart.session import create_local_dataframe
from deedmart.storage.files import HadoopFileSystem

DEFAULT_PARTITION = "whole"
_PARTITION_COLUMN = "table_part"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
# A task writes to up to this many partitions concurrently, buffering one row group in memory for each.
MAX_OPEN_PARTITIONS = 16
ROW_GROUP_BYTES = 16 * 1024 * 1024


def write_partitions(rows: DataFrame, partition_col: str, folder: str) -> None:
    """Write Parquet partitioned by `partition_col`. A task sorts only if it hits the concurrent writer limit."""
    conf = rows.sparkSession.conf
    # Leave this config set: restoring it would break a write that another thread has already planned without a sort.
    if conf.get(_MAX_FILE_WRITERS_CONF, None) is None:
        conf.set(_MAX_FILE_WRITERS_CONF, str(MAX_OPEN_PARTITIONS + 1))
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy(
        partition_col
    ).parquet(folder)


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot: `parts` maps partition names to folders, and `notes` is metadata committed with the data."""

    number: int
    schema: dict[str, Any]
    parts: dict[str, str]
    notes: dict[str, Any]


_EMPTY_VERSION = TableVersion(0, {}, {}, {})


class Table:
    """A versioned Parquet table stored at `path`. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._files = HadoopFileSystem(spark, path)

    def exists(self) -> bool:
        return self.current().number > 0

    def current(self) -> TableVersion:
        """Return the latest committed version, or the empty version 0 if there is none."""
        manifest_path = self._files.last_match(f"{self.path}/versions", "*.json")
        return (
            TableVersion(**json.loads(self._files.first_line(manifest_path)))
            if manifest_path
            else _EMPTY_VERSION
        )

    def version(self, number: int) -> TableVersion:
        """Return a version by number. The data folders of earlier versions are retained."""
        return (
            TableVersion(
                **json.loads(self._files.first_line(self._version_file(number)))
            )
            if number
            else _EMPTY_VERSION
        )

    def location(
        self,
        partitions: Collection[str] | None = None,
        version: TableVersion | None = None,
    ) -> str:
        """Return the Parquet path of the rows that `read` returns: a folder, or a glob for multiple partitions."""
        partition_folders = (version or self.current()).parts
        folders = sorted(
            folder
            for name, folder in partition_folders.items()
            if partitions is None or name in partitions
        )
        return f"{self._files.absolute(self.path)}/" + (
            folders[0] if len(folders) == 1 else f"{{{','.join(folders)}}}"
        )

    def read(
        self,
        partitions: Iterable[str] | None = None,
        version: TableVersion | None = None,
    ) -> DataFrame:
        """Read the given partitions (all by default). The others are pruned without listing their files."""
        version = version or self.current()
        if version.number == 0:
            raise MissingInputError(f"No table at {self.path}")
        selected_partitions = (
            version.parts.keys()
            if partitions is None
            else version.parts.keys() & set(partitions)
        )
        folders = [
            f"{self.path}/{version.parts[name]}" for name in sorted(selected_partitions)
        ]
        schema = StructType.fromJson(version.schema)
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_local_dataframe(self.spark, [], schema)
        )

    def replace(
        self,
        rows: DataFrame,
        part: str | Column = DEFAULT_PARTITION,
        notes: Mapping[str, Any] | None = None,
    ) -> DataFrame:
        """Overwrite the table with `rows` and return a DataFrame over the new version."""
        version = self.draft(rows, part)
        self.publish(version, notes)
        return self.read(version=version)

    def draft(
        self,
        rows: DataFrame,
        part: str | Column = DEFAULT_PARTITION,
        keep: Iterable[str] = (),
    ) -> TableVersion:
        """Write the next version without committing it, so that it can be validated before readers see it.

        `part` is a partition name for all rows, or a column giving each row's partition. The current partitions
        listed in `keep` carry over without being rewritten.
        """
        current = self.current()
        retained = {name: current.parts[name] for name in keep}
        return TableVersion(
            current.number + 1,
            rows.schema.jsonValue(),
            retained | self._write(rows, part),
            current.notes,
        )

    def publish(
        self, version: TableVersion, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Commit a draft, making it visible to readers. Fails if another version was committed since it was drafted."""
        manifest = {**vars(version), "notes": {**version.notes, **(notes or {})}}
        self._files.create(self._version_file(version.number), json.dumps(manifest))

    def unused_folders(self) -> list[str]:
        """List the folders that the current version does not reference. Retention is up to the table's owner."""
        referenced = set(self.current().parts.values())
        unreferenced = []
        for entry in self._files.entries(f"{self.path}/data"):
            folder = f"data/{entry.name}"
            unreferenced += [
                name
                for name in self._parts_in(folder).values() or [folder]
                if name not in referenced
            ]
        return [f"{self.path}/{folder}" for folder in sorted(unreferenced)]

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _write(self, rows: DataFrame, part: str | Column) -> dict[str, str]:
        folder = f"data/{uuid.uuid4().hex}"
        if isinstance(part, str):
            rows.write.parquet(f"{self.path}/{folder}")
            return {part: folder}
        write_partitions(
            rows.withColumn(_PARTITION_COLUMN, part),
            _PARTITION_COLUMN,
            f"{self.path}/{folder}",
        )
        return self._parts_in(folder)

    def _parts_in(self, folder: str) -> dict[str, str]:
        prefix = f"{_PARTITION_COLUMN}="
        entries = self._files.entries(f"{self.path}/{folder}", f"{prefix}*")
        return {
            entry.name.removeprefix(prefix): f"{folder}/{entry.name}"
            for entry in entries
        }
