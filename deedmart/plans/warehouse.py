"""Build, validate and read the stored warehouse, and report its key metrics."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode

from deedmart.errors import MissingInputError
from deedmart.models.dimensions import (
    build_commune_dimension,
    date_dimension,
    type_dimension,
)
from deedmart.models.fact import fact_sales
from deedmart.models.rules import DEFAULT_RULES, Rules
from deedmart.models.staging import STAGING_VIEW, publish_staging
from deedmart.models.star import (
    DIM_COMMUNE,
    DIM_DATE,
    FACT_TABLE,
    MARTS,
    DIM_PROPERTY_TYPE,
    Star,
    StoredStar,
)
from deedmart.quality.audits import control_figures
from deedmart.quality.suite import CHECKS, CheckReport, run_checks
from deedmart.reports.geography import top_communes
from deedmart.reports.overview import median_by_year_type
from deedmart.session import run_concurrently, create_local_dataframe
from deedmart.sources.raw_table import open_source
from deedmart.storage.files import HadoopFileSystem
from deedmart.storage.table import Table, TableVersion

# These dimensions are derived from the fact table, so they are not published if it fails a check.
_FACT_DERIVED_DIMENSIONS = {DIM_DATE: date_dimension, DIM_PROPERTY_TYPE: type_dimension}


def _first_and_last_sales(fact: DataFrame) -> DataFrame:
    """Return the min and max date key per property type, which is enough to derive the date and type dimensions."""
    date_ranges = fact.groupBy("type_bien_key").agg(
        array(F.min("date_key"), F.max("date_key")).alias("ends")
    )
    keys = date_ranges.select("type_bien_key", explode("ends").alias("date_key"))
    return create_local_dataframe(
        fact.sparkSession, keys.collect(), keys.schema
    ).coalesce(1)


@dataclass(frozen=True)
class BuildResult:
    """The star schema produced by a build, whether published or not, and its data quality check results."""

    star: Star
    checks: CheckReport
    withheld: tuple[str, ...]

    def summary(self) -> DataFrame:
        """Return one row per model with its row count, check counts and publication status."""
        spark = self.star.spark
        models = {STAGING_VIEW: self.star.lines, **self.star.marts}
        row_counts = run_concurrently(spark, *[df.count for df in models.values()])
        rows = [
            (
                model,
                row_count,
                sum(check.model == model for check in CHECKS),
                len(self.checks.failed(model)),
                model not in self.withheld,
            )
            for model, row_count in zip(models, row_counts, strict=True)
        ]
        schema = "model string, row_count bigint, checks bigint, failed_checks bigint, published boolean"
        return create_local_dataframe(spark, rows, schema)


class Warehouse:
    """A directory with one table per mart. Staging is a view over the source recorded in the fact table's metadata.

    A build registers each model as a temp view in its own session. Use `catalog.register_warehouse` for other sessions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.tables = {
            name: Table(spark, f"{path.rstrip('/')}/{name}") for name in MARTS
        }

    def build(self, source_path: str, rules: Rules = DEFAULT_RULES) -> BuildResult:
        """Rebuild every model from the raw lines at `source_path`, running the checks before publishing.

        The fact table and commune dimension are published even if checks fail, so failures can be investigated. If
        the fact table fails a check, its derived dimensions are not published and keep their previous versions.
        """
        star, drafts = self._draft(source_path, rules)
        check_report = run_checks(star)
        withheld = (
            tuple(_FACT_DERIVED_DIMENSIONS) if check_report.failed(FACT_TABLE) else ()
        )
        self._publish(
            star, drafts, [name for name in MARTS if name not in withheld], source_path
        )
        return BuildResult(star, check_report, withheld)

    def load(self, source_path: str, rules: Rules = DEFAULT_RULES) -> None:
        """Rebuild and publish every model without running data quality checks."""
        self._publish(*self._draft(source_path, rules), MARTS, source_path)

    def edition(self) -> dict[str, TableVersion]:
        """Return each mart's published version, ignoring dimensions from builds that never published their fact."""
        fact_version = self.tables[FACT_TABLE].current()
        if not (fact_version.number and self.tables[DIM_COMMUNE].exists()):
            raise MissingInputError(f"No warehouse at {self.path}")
        versions = {FACT_TABLE: fact_version}
        for name in (DIM_COMMUNE, *_FACT_DERIVED_DIMENSIONS):
            version = self.tables[name].current()
            while version.notes.get("fact_version", 0) > fact_version.number:
                version = self.tables[name].version(version.number - 1)
            if version.number:
                versions[name] = version
        return versions

    def star(self) -> Star:
        """Return the published star schema. Dimensions that were never published are derived from the fact table."""
        versions = self.edition()
        marts = {
            name: self.tables[name].read(version=version)
            for name, version in versions.items()
        }
        dates, types = (
            marts[name] if name in marts else derive(marts[FACT_TABLE])
            for name, derive in _FACT_DERIVED_DIMENSIONS.items()
        )
        metadata = versions[FACT_TABLE].notes

        def load_lines() -> DataFrame:
            return publish_staging(open_source(self.spark, metadata["source"]))

        return StoredStar(
            marts[FACT_TABLE],
            marts[DIM_COMMUNE],
            dates,
            types,
            load_lines,
            Rules.of(metadata["rules"]),
        )

    def figures(self) -> dict[str, DataFrame]:
        """Return summary reports for sanity-checking a dashboard. Does not modify the warehouse."""
        star = self.star()
        return {
            "control_figures": control_figures(star),
            "median_by_year_type": median_by_year_type(star).orderBy(
                "annee", "type_bien_key"
            ),
            "top_communes": top_communes(star),
        }

    def _draft(
        self, source_path: str, rules: Rules
    ) -> tuple[Star, dict[str, TableVersion]]:
        lines = publish_staging(open_source(self.spark, source_path))
        drafts: dict[str, TableVersion] = {}

        def write_draft(name: str, df: DataFrame) -> DataFrame:
            drafts[name] = self.tables[name].draft(df)
            return self.tables[name].read(version=drafts[name])

        fact, communes = run_concurrently(
            self.spark,
            lambda: write_draft(FACT_TABLE, fact_sales(lines, rules)),
            lambda: write_draft(DIM_COMMUNE, build_commune_dimension(lines)),
        )
        sale_keys = _first_and_last_sales(fact)
        dates, types = run_concurrently(
            self.spark,
            lambda: write_draft(DIM_DATE, date_dimension(sale_keys)),
            lambda: write_draft(DIM_PROPERTY_TYPE, type_dimension(sale_keys)),
        )
        return StoredStar(fact, communes, dates, types, lambda: lines, rules), drafts

    def _publish(
        self,
        star: Star,
        drafts: dict[str, TableVersion],
        mart_names: Sequence[str],
        source_path: str,
    ) -> None:
        absolute_path = HadoopFileSystem(self.spark, source_path).absolute(source_path)
        metadata = {
            "source": absolute_path,
            "rules": asdict(star.rules),
            "fact_version": drafts[FACT_TABLE].number,
        }
        # Publish the fact table last: it is the commit point that switches readers to the new edition.
        for name in sorted(mart_names, key=lambda name: name == FACT_TABLE):
            self.tables[name].publish(drafts[name], metadata)
        for name in mart_names:
            star.marts[name].createOrReplaceTempView(name)
