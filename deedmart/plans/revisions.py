"""Apply later source releases, which correct, add and withdraw whole transfers.

The rows of one transfer in one release form a *version*. The version with the latest `published_at` replaces
all earlier lines of its transfer, even if releases arrive out of order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, min_by, struct

from deedmart.measures.base import measure
from deedmart.measures.comparisons import index_100
from deedmart.models.dimensions import date_dimension
from deedmart.models.fact import classify_changes, diff_facts, fact_sales
from deedmart.models.rules import DEFAULT_RULES, Rules
from deedmart.models.staging import drop_null_keys, stage_lines
from deedmart.operators.joins import HotKeys, join_lookup, anti_join
from deedmart.sources.extracts import RAW_COLUMNS
from deedmart.storage.scratch import checkpointed
from deedmart.storage.table import Table

ROLLING_YEARS = 5

_VERSIONS = "versions"
_RETIRED = "retired"
_NO_LINES = "no-lines"
_PARTITION_EXPR = f"if(retired_lines IS NULL, coalesce(string(millesime), '{_VERSIONS}'), '{_RETIRED}')"
_LINE_COUNT_EXPR = "sum(coalesce(retired_lines, 1))"


def get_latest_versions(revisions: DataFrame) -> DataFrame:
    """Return the publication time (`revised_at`) and `withdrawn` flag of each revised transfer's latest version."""
    latest = F.max(struct(col("published_at").alias("revised_at"), "withdrawn")).alias(
        "latest"
    )
    return (
        drop_null_keys(revisions, "id_mutation")
        .groupBy("id_mutation")
        .agg(latest)
        .select("id_mutation", "latest.*")
    )


def get_version_lines(revisions: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the raw lines of the given versions, excluding withdrawn versions."""
    lines = revisions.select(
        *RAW_COLUMNS, "millesime", col("published_at").alias("revised_at")
    )
    return join_lookup(
        lines,
        versions.filter("NOT withdrawn"),
        ["id_mutation", "revised_at"],
        "left_semi",
    )


def _get_newer_versions(revisions: DataFrame, applied_versions: DataFrame) -> DataFrame:
    """Return each transfer's latest version, checkpointed, unless the same or a later one is already applied."""
    applied_versions = applied_versions.selectExpr(
        "id_mutation", "revised_at AS held_at"
    )
    latest_versions = get_latest_versions(revisions).join(
        applied_versions, "id_mutation", "left"
    )
    return checkpointed(
        latest_versions.filter("held_at IS NULL OR held_at < revised_at")
    )


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)


def _collect_partition_names(df: DataFrame) -> set[str]:
    return {
        partition
        for (partition,) in df.select(expr(_PARTITION_EXPR)).distinct().collect()
    }


class LineStore:
    """Table of raw lines, partitioned by extract year, into which releases are merged.

    Two metadata partitions are committed together with the lines. One tracks the applied version of each revised
    transfer, including withdrawn ones, so stale or replayed releases are always detected. The other stores the
    `retired_lines` count per transfer and year, so releases can still correct the counts of retired years.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path)

    def years(self) -> list[int]:
        return sorted(
            int(name)
            for name in self.table.current().parts.keys()
            - {_VERSIONS, _RETIRED, _NO_LINES}
        )

    def lines(self) -> DataFrame:
        """Return all stored lines. `revised_at` is null for lines that have never been revised."""
        return self.table.read(map(str, self.years())).drop("retired_lines")

    def location(self) -> str:
        """Return a plain Parquet location for `lines`. If there are none, write an empty file to provide the schema."""
        if not self.years():
            self.table.publish(
                self.table.draft(
                    self.table.read([]), _NO_LINES, keep=self.table.current().parts
                )
            )
        return self.table.location({_NO_LINES, *map(str, self.years())})

    def line_counts(self) -> DataFrame:
        """Return the `line_count` of every extract year, including retired years."""
        df = self.table.read([*map(str, self.years()), _RETIRED])
        return df.groupBy("millesime").agg(expr(_LINE_COUNT_EXPR).alias("line_count"))

    def start(self, raw_lines: DataFrame) -> None:
        """Run the initial load, unless the table already exists."""
        if not self.table.exists():
            null_metadata = [
                "timestamp(NULL) AS revised_at",
                "bigint(NULL) AS retired_lines",
            ]
            self.table.replace(
                raw_lines.selectExpr(*RAW_COLUMNS, "millesime", *null_metadata),
                col("millesime"),
            )

    def merge(self, revisions: DataFrame) -> None:
        """Apply one or more complete releases in a single commit, rewriting only the affected partitions."""
        new_versions = _get_newer_versions(revisions, self.table.read([_VERSIONS]))
        if new_versions.isEmpty():
            return
        hot_keys = HotKeys(self.table.read(), ["id_mutation"])
        upserts = _union_by_name(
            get_version_lines(revisions, new_versions),
            new_versions.select("id_mutation", "revised_at"),
        )
        affected_partitions = _collect_partition_names(
            _union_by_name(self.table.read([]), upserts)
        )
        # Partitions that receive rows are rewritten anyway, so only scan the others for rows to delete.
        if other_partitions := self.table.current().parts.keys() - affected_partitions:
            deletes = join_lookup(
                self.table.read(other_partitions),
                new_versions,
                ["id_mutation"],
                "left_semi",
                hot_keys,
            )
            affected_partitions |= _collect_partition_names(deletes)
        unchanged = anti_join(
            self.table.read(affected_partitions),
            new_versions,
            ["id_mutation"],
            hot_keys,
        )
        self._rewrite(affected_partitions, _union_by_name(unchanged, upserts))

    def retire(self, retention_years: int = ROLLING_YEARS) -> None:
        """Permanently reduce extract years to line counts once outside the window ending at the latest year."""
        years = self.years()
        if expired_years := {
            str(year) for year in years if year <= years[-1] - retention_years
        }:
            transfers = self.table.read({*expired_years, _RETIRED}).groupBy(
                "id_mutation", "millesime"
            )
            counts = transfers.agg(expr(_LINE_COUNT_EXPR).alias("retired_lines"))
            self._rewrite(
                {*expired_years, _RETIRED}, _union_by_name(self.table.read([]), counts)
            )

    def _rewrite(self, partitions: set[str], df: DataFrame) -> None:
        self.table.publish(
            self.table.draft(
                df,
                expr(_PARTITION_EXPR),
                keep=self.table.current().parts.keys() - partitions,
            )
        )


def roll_window(
    store: LineStore, fact_table: Table, date_table: Table, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Retire expired years, rebuild the fact and date tables, and rebase the index to the earliest retained year."""
    store.retire()
    retained_lines = stage_lines(store.lines(), carry=["millesime"])
    sales = fact_table.replace(fact_sales(retained_lines, rules, carry=["millesime"]))
    date_table.replace(date_dimension(sales))

    yearly_metrics = checkpointed(
        measure(sales, ["millesime"], "sale_count", "median_prix_m2")
    )
    return (
        store.line_counts()
        .join(yearly_metrics, "millesime", "left")
        .withColumn(
            "base", yearly_metrics.agg(min_by("median_prix_m2", "millesime")).scalar()
        )
        .select(
            "millesime",
            col("millesime").isin(store.years()).alias("kept"),
            "line_count",
            expr("coalesce(sale_count, 0) AS sale_count"),
            "median_prix_m2",
            index_100("median_prix_m2", "base").alias("index_100"),
        )
    )


def refresh_fact(
    fact_table: Table,
    change_log: Table,
    revisions: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> None:
    """Apply one or more complete releases to the fact table, logging the `old` and `new` row of each revised transfer.

    A sale depends only on its own transfer's lines, so only revised transfers are rebuilt. The change log is written
    first, to a partition named after the next fact version, so a retry overwrites it instead of appending. The log
    also tracks the applied version of each transfer, so stale or replayed releases have no effect.
    """
    current_version = fact_table.current()
    applied_versions = get_latest_versions(revisions).filter("false")
    if change_log.exists():
        applied_versions = (
            _read_change_log(fact_table, change_log)
            .groupBy("id_mutation")
            .agg(F.max("revised_at").alias("revised_at"))
        )
    new_versions = _get_newer_versions(revisions, applied_versions)
    current_sales = fact_table.read(version=current_version)
    old_sales = join_lookup(current_sales, new_versions, ["id_mutation"], "left_semi")
    new_sales = fact_sales(
        stage_lines(get_version_lines(revisions, new_versions)), rules
    )
    entries = new_versions.select("id_mutation", "revised_at").join(
        diff_facts(old_sales, new_sales), "id_mutation", "left"
    )
    partition = str(current_version.number + 1)
    change_log.publish(
        change_log.draft(
            entries.withColumn("fact_version", lit(int(partition))),
            partition,
            keep=change_log.current().parts,
        )
    )
    if not new_versions.isEmpty():
        changes = change_log.read([partition]).filter("change IS NOT NULL")
        unchanged = join_lookup(current_sales, changes, ["id_mutation"], "left_anti")
        fact_table.replace(
            unchanged.unionByName(changes.filter("new IS NOT NULL").select("new.*"))
        )


def _read_change_log(
    fact_table: Table, change_log: Table, since_version: int = 0
) -> DataFrame:
    return change_log.read(
        str(version)
        for version in range(since_version + 1, fact_table.current().number + 1)
    )


def get_fact_changes(
    fact_table: Table, change_log: Table, since_version: int = 0
) -> DataFrame:
    """Return the net change per sale since `since_version` (default: the initial load) for downstream replicas."""
    aggregates = [
        min_by("old", "fact_version").alias("old"),
        max_by("new", "fact_version").alias("new"),
    ]
    net_changes = (
        _read_change_log(fact_table, change_log, since_version)
        .filter("change IS NOT NULL")
        .groupBy("id_mutation")
        .agg(*aggregates)
    )
    return classify_changes(net_changes).selectExpr(
        "id_mutation",
        "change",
        "old.date_key AS old_date",
        "new.date_key AS new_date",
        "old.valeur_fonciere AS old_price",
        "new.valeur_fonciere AS new_price",
        "old.prix_m2 AS old_prix_m2",
        "new.prix_m2 AS new_prix_m2",
    )
