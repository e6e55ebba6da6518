"""The raw table: the records of every extract, stored once as Parquet and partitioned by department and year."""

from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from deedmart.datasets import read_parquet
from deedmart.errors import MissingInputError
from deedmart.session import create_local_dataframe
from deedmart.sources.deliveries import Deliveries, Delivery, LandingFolder
from deedmart.storage.files import HadoopFileSystem
from deedmart.storage.table import Table

_REJECTED_PREFIX = "rejected-"


@dataclass(frozen=True)
class StoredExtract:
    """Metadata for an ingested extract: its source delivery and its accepted and rejected record counts."""

    received_us: int
    file_id: int
    lines_accepted: int
    lines_rejected: int


class RawTable:
    """Raw lines, rejected records and extract metadata, committed atomically so that ingestion is idempotent."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = Table(spark, path)

    def extracts(self) -> dict[str, StoredExtract]:
        """Return the metadata of the stored extracts, keyed by file name."""
        metadata = self.table.current().notes.get("extracts", {})
        return {name: StoredExtract(**extract) for name, extract in metadata.items()}

    def extract_names(self) -> set[str]:
        return set(self.extracts())

    def lines(self, names: Iterable[str] | None = None) -> DataFrame:
        """Read the raw lines of the named extracts (all by default), without scanning other partitions."""
        return self.table.read(self.extracts() if names is None else names).drop(
            "rejected_text"
        )

    def rejected(self) -> DataFrame:
        """Return the malformed records of every ingested delivery, including superseded ones."""
        partitions = [
            name
            for name in self.table.current().parts
            if name.startswith(_REJECTED_PREFIX)
        ]
        return self.table.read(partitions).select(
            "file_id", "file_name", "rejected_text"
        )

    def ingest(self, deliveries: Deliveries) -> DataFrame:
        """Ingest the first delivery of each new extract and return a load report covering every delivery."""
        stored = self.extracts()
        if not stored and not deliveries.first():
            raise MissingInputError("No extract has been delivered")
        self._store(
            deliveries,
            [
                delivery
                for name, delivery in deliveries.first().items()
                if name not in stored
            ],
        )

        counts = [
            (meta.file_id, meta.lines_accepted, meta.lines_rejected)
            for meta in self.extracts().values()
        ]
        counts_df = create_local_dataframe(
            self.spark, counts, "file_id bigint, accepted bigint, rejected bigint"
        )
        return deliveries.log.join(counts_df, "file_id", "left").selectExpr(
            "file_id",
            "file_name",
            "departement",
            "millesime",
            """CASE WHEN status IN ('ignored', 'empty') THEN status
                    WHEN accepted IS NULL THEN 'already_present'
                    ELSE 'loaded' END AS status""",
            "coalesce(accepted, 0) AS lines_accepted",
            "coalesce(rejected, 0) AS lines_rejected",
        )

    def replace_redelivered(self, deliveries: Deliveries) -> list[str]:
        """Fully overwrite each stored extract that has a newer delivery, and return the replaced file names."""
        stored = self.extracts()
        redeliveries = [
            latest
            for name, latest in deliveries.latest().items()
            if name in stored
            and latest > Delivery(stored[name].received_us, stored[name].file_id, name)
        ]
        self._store(deliveries, redeliveries)
        return sorted(delivery.file_name for delivery in redeliveries)

    def _store(self, deliveries: Deliveries, to_load: Collection[Delivery]) -> None:
        if not to_load:
            return
        current = self.table.current()
        retained_partitions = current.parts.keys() - {
            delivery.file_name for delivery in to_load
        }
        partition_expr = expr(
            f"if(rejected_text IS NULL, file_name, '{_REJECTED_PREFIX}{current.number + 1}')"
        )
        version = self.table.draft(
            deliveries.parse(to_load, clustered=True),
            partition_expr,
            retained_partitions,
        )

        new_df = self.table.read(version.parts.keys() - retained_partitions, version)
        counts_df = new_df.groupBy("file_id").agg(
            expr("count_if(rejected_text IS NULL)"), count("rejected_text")
        )
        counts = {file_id: line_counts for file_id, *line_counts in counts_df.collect()}
        extracts = self.extracts() | {
            loaded.file_name: StoredExtract(
                loaded.received_us, loaded.file_id, *counts.get(loaded.file_id, (0, 0))
            )
            for loaded in to_load
        }
        self.table.publish(
            version,
            {"extracts": {name: asdict(meta) for name, meta in extracts.items()}},
        )


def ingest_extracts(
    spark: SparkSession, landing_path: str, raw_table_path: str
) -> DataFrame:
    """Load the new extracts of a landing folder into a raw table, and report on every file found."""
    return RawTable(spark, raw_table_path).ingest(LandingFolder(spark, landing_path))


def read_extracts(spark: SparkSession, landing_path: str) -> DataFrame:
    """All extracts of a landing folder as one table of text, without storing them."""
    return LandingFolder(spark, landing_path).lines()


def open_source(spark: SparkSession, path: str) -> DataFrame:
    """The raw lines at `path`, which is a raw table, a landing folder of extracts, or plain Parquet.

    A landing folder is unzipped again by every job that reads it, so a large one should be ingested first.
    """
    raw_table = RawTable(spark, path)
    if raw_table.table.exists():
        return raw_table.lines()
    return (
        read_extracts(spark, path)
        if _is_landing_folder(spark, path)
        else read_parquet(spark, path)
    )


def get_parquet_location(spark: SparkSession, path: str) -> str | None:
    """Return the Parquet path for querying the `open_source` rows in plain SQL, or None if there is none."""
    raw_table = RawTable(spark, path)
    if raw_table.table.exists():
        partitions = raw_table.extract_names() & raw_table.table.current().parts.keys()
        return raw_table.table.location(partitions) if partitions else None
    return None if _is_landing_folder(spark, path) else path


def _is_landing_folder(spark: SparkSession, path: str) -> bool:
    fs = HadoopFileSystem(spark, path)
    return any(fs.last_match(path, pattern) for pattern in ("*.csv.gz*", "*/*.csv.gz*"))
