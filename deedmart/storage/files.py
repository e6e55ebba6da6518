"""File operations that DataFrame readers and writers lack, for any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

from deedmart.errors import StorageError


@dataclass(frozen=True)
class FileEntry:
    """A file or folder in a directory listing."""

    path: str
    is_folder: bool
    size: int
    modified_ms: int

    @property
    def name(self) -> str:
        return self.path.rsplit("/", 1)[-1]

    @property
    def folder(self) -> str:
        return self.path.rsplit("/", 1)[0]


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `root`: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop_class("fs.Path")
        self._fs = self._path(root).getFileSystem(self._conf)

    def _hadoop_class(self, name: str):
        return getattr(self._jvm, f"org.apache.hadoop.{name}")

    @cached_property
    def _codecs(self):
        return self._hadoop_class("io.compress.CompressionCodecFactory")(self._conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified form of `path`, independent of the working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        return self._fs.getFileStatus(self._path(path)).getLen()

    def parquet_rows(self, path: str) -> int:
        """Return the row count from a Parquet file's footer."""
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
            self._conf, self._path(path)
        )
        with closing(reader):
            return reader.getRecordCount()

    def entries(self, folder: str, pattern: str = "*") -> list[FileEntry]:
        """List the entries under `folder` that match a glob, sorted by name. A missing folder gives an empty list."""
        return [
            FileEntry(
                status.getPath().toString(),
                status.isDirectory(),
                status.getLen(),
                status.getModificationTime(),
            )
            for status in self._glob(folder, pattern)
        ]

    def last_match(self, folder: str, pattern: str) -> str | None:
        """Return the last matching path in name order, or None, without fetching metadata for the other matches."""
        matches = self._glob(folder, pattern)
        return matches[-1].getPath().toString() if matches else None

    def _glob(self, folder: str, pattern: str):
        escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
        return self._fs.globStatus(self._path(f"{escaped_folder}/{pattern}")) or ()

    def first_line(self, path: str) -> str | None:
        """Read only up to the first line feed, decompressing if needed. Return None for an empty file."""
        hadoop_path = self._path(path)
        codec = self._codecs.getCodec(hadoop_path)
        stream = self._fs.open(hadoop_path)
        try:
            if codec is not None:
                stream = codec.createInputStream(stream)
            line = self._hadoop_class("io.Text")()
            bytes_read = self._hadoop_class("util.LineReader")(stream, b"\n").readLine(
                line
            )
            return (
                line.toString().removeprefix("\N{BYTE ORDER MARK}")
                if bytes_read
                else None
            )
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        folder = path.rsplit("/", 1)[0]
        temp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
        with closing(self._fs.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. An existing target is never overwritten."""
        destination = self._path(target)
        self._fs.mkdirs(destination.getParent())
        if self._fs.exists(destination) or not self._fs.rename(
            self._path(source), destination
        ):
            raise StorageError(f"Could not move {source} to {target}")


class TemporaryFolder(HadoopFileSystem):
    """A temporary folder under `parent` that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, parent)
        self.path = f"{parent.rstrip('/')}/deedmart-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(self.path))
        self._fs.deleteOnExit(self._path(self.path))

    def remove(self, name: str) -> None:
        """Recursively delete `name` from this folder without waiting for the application to exit."""
        self._fs.delete(self._path(f"{self.path}/{name}"), True)
