"""Synthetic test data builders and helpers for inspecting results."""

import gzip
import os
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame
from pyspark.sql.types import StructType

from deedmart.models.staging import stage_lines
from deedmart.models.star import DerivedStar
from deedmart.session import create_local_dataframe
from deedmart.sources.extracts import RAW_COLUMNS
from deedmart.storage.table import Table
from deedmart.streaming.streams import LINE_SCHEMA


def line(
    transfer_id,
    price="200000",
    area="100",
    day="2021-03-05",
    commune="01001",
    kind="Maison",
    **overrides,
) -> dict:
    """Build a raw line that defaults to a valid house sale."""
    return {
        "id_mutation": transfer_id,
        "valeur_fonciere": price,
        "surface_reelle_bati": area,
        "date_mutation": day,
        "code_commune": commune,
        "nom_commune": {"01002": "Beta", "01004": "Gamma"}.get(commune, "Alpha"),
        "code_departement": commune and commune[:2],
        "type_local": kind,
        "nature_mutation": "Vente",
        "millesime": 2021,
        "loaded_at": datetime(2022, 4, 1, tzinfo=UTC),
        "withdrawn": False,
        **overrides,
    }


def make_revision(transfer_id, month: int, **overrides) -> dict:
    """Build a raw line published in the given month of 2026."""
    return line(
        transfer_id, published_at=datetime(2026, month, 1, tzinfo=UTC), **overrides
    )


# Transfers that pass and fail each cleaning rule. Six are valid sales, dated 2021, 2022 and 2024.
BOUNDARY_LINES = [
    line("with annexes", surface_terrain="500"),
    line("with annexes", kind="Dépendance", area=None),
    line("with annexes", kind=None, area=None, surface_terrain="1200"),
    line("comma", "150000,50", "50", "2021-03-07", kind="Appartement"),
    line("plain", "264000", "120", "2022-03-10"),
    line("lowest", "30000", "100", "2022-06-01", "01002", ancien_code_commune="01901"),
    line("highest", "200000", "10", "2024-02-29", "2A003", "Appartement"),
    line(
        "too cheap", "29999", "100", "2022-06-02", "01002", ancien_code_commune="01902"
    ),
    line(
        "too dear",
        "200001",
        "10",
        "2022-06-03",
        "01002",
        "Appartement",
        ancien_code_commune="01901",
    ),
    line(
        "nine metres",
        "45000",
        "9",
        "2022-07-01",
        "01004",
        "Appartement",
        ancien_code_commune="",
    ),
    *[line("twice", "300000", "90", "2022-08-01", "01004")] * 2,
    line("exchange", "180000", "60", "2020-05-01", "01004", nature_mutation="Echange"),
    line("unreadable", "n/a", "80", "2023-01-10", "01004"),
    line("free", "0", "80", "2023-01-11", "01004"),
    line("with cellar", "160000", "40", "2024-07-14", "01002", "Appartement"),
    line("with cellar", "160000", "8", "2024-07-14", "01002", "Appartement"),
    line(None),
]


def make_raw_df(
    spark: SparkSession, lines: Sequence[dict], schema: str = LINE_SCHEMA
) -> DataFrame:
    names = StructType.fromDDL(schema).names
    return create_local_dataframe(
        spark, [[record.get(name) for name in names] for record in lines], schema
    ).coalesce(1)


def build_star_schema(spark: SparkSession, lines: Sequence[dict]) -> DerivedStar:
    return DerivedStar(stage_lines(make_raw_df(spark, lines)))


def write_lines(
    spark: SparkSession,
    output_dir: Path,
    lines: Sequence[dict],
    schema: str = LINE_SCHEMA,
) -> str:
    """Append raw lines to a directory as a single Parquet file."""
    make_raw_df(spark, lines, schema).write.mode("append").parquet(str(output_dir))
    return str(output_dir)


def write_gzip_extract(
    path: Path, content: str | Sequence[dict], received: int = 1
) -> None:
    """Write a gzip file containing the given text, or the given lines as CSV with the standard header."""
    if not isinstance(content, str):
        csv_rows = [
            ",".join(f'"{record.get(name) or ""}"' for name in RAW_COLUMNS)
            for record in content
        ]
        content = "\n".join([",".join(RAW_COLUMNS), *csv_rows])
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(content.encode()))
    os.utime(path, (received, received))


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    pairs = df.select(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs), f"{key_col} is not unique"
    return dict(pairs)


@contextmanager
def stopped_before_publishing(table_name: str) -> Iterator[None]:
    """Simulate a failure just before the wrapped job publishes the named table."""
    original_publish = Table.publish

    def failing_publish(table, *args):
        if table.path.endswith(f"/{table_name}"):
            raise RuntimeError("simulated stop")
        original_publish(table, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="simulated stop"
    ):
        patch.setattr(Table, "publish", failing_publish)
        yield


class ParquetWrite(NamedTuple):
    """A recorded Parquet write, with the output partition count at which a task falls back to sorting."""

    path: str
    rows: DataFrame
    sorted_from_parts: int


@contextmanager
def recorded_writes() -> Iterator[list[ParquetWrite]]:
    """Record the Parquet writes made by the wrapped job."""
    original_parquet = DataFrameWriter.parquet
    writes = []

    def record_write(writer, path):
        max_writers = writer._df.sparkSession.conf.get(
            "spark.sql.maxConcurrentOutputFileWriters"
        )
        writes.append(ParquetWrite(path, writer._df, int(max_writers)))
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", record_write)
        yield writes


@contextmanager
def recorded_scans() -> Iterator[Counter]:
    """Count scans per file across the query plans executed by the wrapped job."""
    scans = Counter()

    def track_scans(action):
        def wrapper(instance, *args, **kwargs):
            df = instance._df if isinstance(instance, DataFrameWriter) else instance
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            for leaf in map(leaves.apply, range(leaves.size())):
                if leaf.nodeName() == "LogicalRelation":
                    scans.update(list(leaf.relation().inputFiles()))
            return action(instance, *args, **kwargs)

        return wrapper

    actions = {
        ClassicDataFrame: ("collect", "count", "isEmpty"),
        DataFrameWriter: ("parquet", "save"),
    }
    with pytest.MonkeyPatch.context() as patch:
        for cls, method_names in actions.items():
            for name in method_names:
                patch.setattr(cls, name, track_scans(getattr(cls, name)))
        yield scans


def sum_operator_metric(
    df: DataFrame, pattern: str, metric: str = "numOutputRows"
) -> int:
    """Execute `df` and sum a metric over the physical operators whose description matches `pattern`."""

    def sum_subtree(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_subtree(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_subtree(node.plan())
        node_value = (
            node.metrics().apply(metric).value()
            if re.match(pattern, node.simpleString(100))
            else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    df.collect()
    return sum_subtree(df._jdf.queryExecution().executedPlan())


def count_shuffled_rows(df: DataFrame) -> int:
    return sum_operator_metric(df, "Exchange", "shuffleRecordsWritten")
