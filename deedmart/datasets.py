"""Read input tables, stored as `<name>.parquet` in a data directory, and resolve job output paths."""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from deedmart.errors import MissingInputError
from deedmart.models.rules import DEFAULT_RULES, Rules
from deedmart.models.staging import stage_lines
from deedmart.models.star import DerivedStar
from deedmart.sources.deliveries import RecordedDeliveries
from deedmart.storage.scratch import new_scratch_path

LINES = "mutation_lines"
REVISIONS = "mutation_revisions"


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with the schema inferred from the files, so that missing columns can be detected."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise MissingInputError(f"No data at {path}") from error
        raise


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name))


def read_raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the untyped lines of all ingested transfers."""
    return read_table(spark, data_dir, LINES)


def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_lines(read_raw_lines(spark, data_dir))


def build_derived_star(
    spark: SparkSession, data_dir: str, rules: Rules = DEFAULT_RULES
) -> DerivedStar:
    return DerivedStar(staged_lines(spark, data_dir), rules)


def read_recorded_deliveries(spark: SparkSession, data_dir: str) -> RecordedDeliveries:
    """Read the delivered extracts logged in the `extract_files` and `extract_rows` tables."""
    files, rows = (
        read_table(spark, data_dir, name) for name in ("extract_files", "extract_rows")
    )
    return RecordedDeliveries(files, rows)


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for `name` under `output_dir`, falling back to a scratch path scoped to this run."""
    return (
        f"{output_dir.rstrip('/')}/{name}"
        if output_dir
        else new_scratch_path(spark, name)
    )
