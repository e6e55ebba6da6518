"""Publish the warehouse to the SQL catalog: staging as a view, and each mart as an external Parquet table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from deedmart.errors import StorageError
from deedmart.models.staging import STAGING_VIEW, build_staging_query
from deedmart.models.star import FACT_TABLE, MARTS
from deedmart.plans.export import export_star
from deedmart.plans.warehouse import Warehouse
from deedmart.session import run_concurrently, create_local_dataframe
from deedmart.sources.raw_table import get_parquet_location
from deedmart.storage.files import HadoopFileSystem

STAGING_RELATION = f"staging.{STAGING_VIEW}"


def build_catalog_statements(warehouse: Warehouse) -> list[str]:
    """SQL that names the current edition `staging.stg_mutations` and `marts.<mart>`, in place of any other.

    The fact loses its name first and gets it back last, so a mix of editions never looks complete. The tables are
    external: dropping them removes no file. There is no view of a warehouse built straight from gzip files.
    """
    versions = warehouse.edition()
    statements = [
        f"CREATE SCHEMA IF NOT EXISTS {schema}" for schema in ("staging", "marts")
    ]
    statements += [
        *(f"DROP TABLE IF EXISTS marts.{name}" for name in MARTS),
        f"DROP VIEW IF EXISTS {STAGING_RELATION}",
    ]
    if source_path := get_parquet_location(
        warehouse.spark, versions[FACT_TABLE].notes["source"]
    ):
        escaped_path = source_path.replace("`", "``")
        statements.append(
            f"CREATE VIEW {STAGING_RELATION} AS {build_staging_query(f'parquet.`{escaped_path}`')}"
        )
    for name in reversed(versions):
        location = (
            warehouse.tables[name]
            .location(version=versions[name])
            .replace("\\", r"\\")
            .replace("'", r"\'")
        )
        columns_ddl = StructType.fromJson(versions[name].schema).toNullable().toDDL()
        statements.append(
            f"CREATE TABLE marts.{name} ({columns_ddl}) USING parquet LOCATION '{location}'"
        )
    return statements


def register_warehouse(warehouse: Warehouse) -> None:
    """Run the catalog DDL and save it under `<warehouse>/catalog` for readers that use a different catalog."""
    spark = warehouse.spark
    statements = build_catalog_statements(warehouse)
    for table in (f"marts.{name}" for name in MARTS):
        if (
            spark.catalog.tableExists(table)
            and spark.catalog.getTable(table).tableType != "EXTERNAL"
        ):
            raise StorageError(f"{table} exists and is not a published mart")
    for statement in statements:
        spark.sql(statement)
    script_path = (
        f"{warehouse.path}/catalog/{warehouse.edition()[FACT_TABLE].number:010d}.sql"
    )
    if not (fs := HadoopFileSystem(spark, script_path)).exists(script_path):
        fs.create(script_path, "".join(f"{statement};\n" for statement in statements))


def publish_warehouse(
    warehouse: Warehouse, source_path: str, export_dir: str
) -> DataFrame:
    """Build, register and export the warehouse. Return the row counts and total price of each published relation."""
    spark = warehouse.spark
    warehouse.load(source_path)
    register_warehouse(warehouse)
    manifest = export_star(warehouse, export_dir).collect()
    export_counts = {STAGING_RELATION: None} | {
        f"marts.{export.table_name}": export.row_count for export in manifest
    }
    stats = run_concurrently(
        spark,
        *[
            partial(_collect_relation_stats, spark, *item)
            for item in export_counts.items()
        ],
    )
    return create_local_dataframe(
        spark,
        stats,
        "relation string, row_count bigint, total_price double, exported_rows bigint",
    )


def _collect_relation_stats(
    spark: SparkSession, relation: str, exported: int | None
) -> tuple[str, int, float | None, int | None]:
    df = spark.table(relation)
    total_price = (
        F.sum("valeur_fonciere") if "valeur_fonciere" in df.columns else lit(None)
    )
    return relation, *df.agg(count("*"), total_price).first(), exported
