"""Build, test, measure and export a warehouse of property sales.

A command prints its report, and exits with status 1 if an input is missing or a check fails.
"""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Iterable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from deedmart.datasets import read_parquet
from deedmart.errors import CheckFailedError, ConfigurationError, DeedmartError
from deedmart.measures.comparisons import BASE_YEAR, all_measures
from deedmart.models.rules import THRESHOLDS, Rules
from deedmart.plans import catalog
from deedmart.plans.export import WRITE_OPTIONS, export_star
from deedmart.plans.refresh import refresh_warehouse, validate_each_extract
from deedmart.plans.warehouse import Warehouse
from deedmart.quality.profile import profile_source
from deedmart.quality.suite import CHECKS, CheckReport, run_checks
from deedmart.session import get_session
from deedmart.sources.deliveries import LandingFolder
from deedmart.sources.inventory import select_extracts
from deedmart.sources.raw_table import RawTable, open_source
from deedmart.storage.scratch import checkpointed
from deedmart.streaming import models, monitors
from deedmart.streaming.streams import (
    LINE_SCHEMA,
    RECORD_SCHEMA,
    REVISION_SCHEMA,
    read_stream,
)

_QUERY_PACKAGES = (
    "sources",
    "models",
    "quality",
    "plans",
    "measures",
    "reports",
    "learning",
)
_REPORT_MODULES = (
    "reports.overview",
    "reports.trends",
    "reports.geography",
    "reports.typology",
    "reports.links",
    "reports.approximate",
    "learning.indices",
    "learning.forecast",
)
_STREAMS = {
    "records": (RECORD_SCHEMA, models.stage_extract_records),
    "fact": (LINE_SCHEMA, models.maintain_fact),
    "communes": (LINE_SCHEMA, models.maintain_commune_dimension),
    "load-quality": (LINE_SCHEMA, monitors.monitor_load_quality),
    "revisions": (REVISION_SCHEMA, monitors.track_latest_revisions),
}


def _public_functions(modules: Iterable[str]) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in (import_module(f"deedmart.{name}") for name in modules)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Every function of a `queries` module. Each turns a data folder into a DataFrame."""
    return _public_functions(f"{package}.queries" for package in _QUERY_PACKAGES)


def star_reports() -> dict[str, Callable[..., DataFrame]]:
    """The reports that need nothing but a star."""

    def required(function: Callable) -> list[str]:
        return [
            name
            for name, item in inspect.signature(function).parameters.items()
            if item.default is item.empty
        ]

    functions = _public_functions(_REPORT_MODULES)
    return {
        name: function
        for name, function in functions.items()
        if required(function) == ["star"]
    }


def _show(rows: DataFrame, options: argparse.Namespace) -> None:
    rows.show(options.rows, truncate=False)


def _save_or_show(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.save:
        rows.write.parquet(options.save)
    else:
        _show(rows, options)


def _rules(options: argparse.Namespace) -> Rules:
    return Rules.of({name: getattr(options, name) for name in THRESHOLDS})


def _report_and_enforce_checks(spark: SparkSession, checks: CheckReport) -> None:
    checks.to_frame(spark).show(len(CHECKS), truncate=False)
    checks.raise_if_failed()


def ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the new extracts of a landing folder into the raw table."""
    deliveries = LandingFolder(spark, options.landing)
    raw = RawTable(spark, options.raw_table)
    if options.replace_redelivered:
        raw.replace_redelivered(deliveries)
    _show(raw.ingest(deliveries).orderBy("file_name"), options)


def select(spark: SparkSession, options: argparse.Namespace) -> None:
    """Read only some departments and years of the raw table."""
    selection = select_extracts(
        RawTable(spark, options.raw_table), options.departments, options.years
    )
    if options.save:
        selection.lines.write.parquet(options.save)
    _show(selection.summary.orderBy("departement", "millesime"), options)


def explore(spark: SparkSession, options: argparse.Namespace) -> None:
    """Profile a source: a landing folder, a raw table or Parquet files."""
    _show(
        profile_source(open_source(spark, options.source)).orderBy(
            "section", "amount", ascending=False
        ),
        options,
    )


def validate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build and test a star from each landed extract alone, without publishing anything."""
    extracts = checkpointed(
        validate_each_extract(LandingFolder(spark, options.landing), _rules(options))
    )
    _show(extracts.orderBy("passed", "file_name"), options)
    if failed := extracts.filter("NOT passed").count():
        raise CheckFailedError(f"{failed} extract(s) failed a check")


def build(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild and test the warehouse from a source."""
    warehouse = Warehouse(spark, options.warehouse)
    if options.no_checks:
        warehouse.load(options.source, _rules(options))
        return
    outcome = warehouse.build(options.source, _rules(options))
    _show(outcome.summary(), options)
    _report_and_enforce_checks(spark, outcome.checks)


def check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the checks on a stored warehouse, showing the offending rows of those that fail."""
    star = Warehouse(spark, options.warehouse).star()
    checks = run_checks(star)
    for failed in checks.failed():
        print(failed.name)
        _show(failed.offenders(star), options)
    _report_and_enforce_checks(spark, checks)


def figures(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the control figures, the headline medians and the dearest communes."""
    for title, table in Warehouse(spark, options.warehouse).figures().items():
        print(title)
        _show(table, options)


def measure(spark: SparkSession, options: argparse.Namespace) -> None:
    """Evaluate the eleven measures under a grouping and filters."""
    filters: dict[str, list[str]] = {}
    for column, value in options.where:
        filters.setdefault(column, []).append(value)
    measures = all_measures(
        Warehouse(spark, options.warehouse).star(),
        options.by,
        filters,
        options.base_year,
    )
    _show(measures.orderBy(*options.by) if options.by else measures, options)


def report(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compute one report from the stored warehouse."""
    _save_or_show(
        star_reports()[options.name](Warehouse(spark, options.warehouse).star()),
        options,
    )


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Export the four marts for a dashboard tool."""
    _show(
        export_star(
            Warehouse(spark, options.warehouse), options.exports, options.format
        ),
        options,
    )


def register(spark: SparkSession, options: argparse.Namespace) -> None:
    """Name the warehouse's current edition in the catalog, as staging.stg_mutations and marts.<mart>."""
    catalog.register_warehouse(Warehouse(spark, options.warehouse))
    _show(spark.sql("SHOW TABLES IN marts").filter("NOT isTemporary"), options)


def refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load new extracts, rebuild and test the warehouse, and export it if every check passes."""
    warehouse = Warehouse(spark, options.warehouse)
    _report_and_enforce_checks(
        spark,
        refresh_warehouse(
            options.landing, warehouse, options.exports, _rules(options)
        ).checks,
    )


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Bring a streamed table up to date with the Parquet files that have arrived in a folder."""
    schema, job = _STREAMS[options.table]
    inputs = [read_stream(spark, options.arrivals, schema, options.files_per_batch)]
    if options.table == "records":
        if not options.deliveries:
            raise ConfigurationError("Staging records needs --deliveries")
        inputs.append(read_parquet(spark, options.deliveries))
    _show(job(*inputs, options.target), options)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on a folder of input tables."""
    query = named_queries()[options.query]
    stores_tables = "output" in inspect.signature(query).parameters
    _save_or_show(
        query(
            spark,
            options.data_dir,
            **({"output": options.output} if stores_tables else {}),
        ),
        options,
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="deedmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        handler: Callable, *paths: str, rules: bool = False
    ) -> argparse.ArgumentParser:
        own = commands.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        own.set_defaults(handler=handler)
        for path in paths:
            own.add_argument(path)
        for name in THRESHOLDS if rules else ():
            own.add_argument(
                f"--{name.replace('_', '-')}",
                type=float,
                help=f"default {getattr(Rules, name):g}",
            )
        own.add_argument("--rows", type=int, default=60, help="how many rows to print")
        return own

    own = command(ingest, "landing", "raw_table")
    own.add_argument(
        "--replace-redelivered",
        action="store_true",
        help="let later deliveries replace stored ones",
    )
    own = command(select, "raw_table")
    own.add_argument("--departments", nargs="+", required=True)
    own.add_argument("--years", nargs="+", type=int, required=True)
    own.add_argument("--save", help="a new folder for the selected lines, as Parquet")
    command(explore, "source")
    command(validate, "landing", rules=True)
    own = command(build, "source", "warehouse", rules=True)
    own.add_argument(
        "--no-checks",
        action="store_true",
        help="publish every model without testing it",
    )
    command(check, "warehouse")
    command(figures, "warehouse")
    own = command(measure, "warehouse")
    own.add_argument("--by", nargs="*", default=[], metavar="COLUMN")
    own.add_argument(
        "--where", nargs=2, action="append", default=[], metavar=("COLUMN", "VALUE")
    )
    own.add_argument("--base-year", type=int, default=BASE_YEAR)
    own = command(report)
    own.add_argument(
        "name",
        choices=sorted(star_reports()),
        metavar="name",
        help="one of: %(choices)s",
    )
    own.add_argument("warehouse")
    own.add_argument("--save", help="a new folder for the result, as Parquet")
    command(export, "warehouse", "exports").add_argument(
        "--format", choices=WRITE_OPTIONS, default="parquet"
    )
    command(register, "warehouse")
    command(refresh, "landing", "warehouse", "exports", rules=True)
    own = command(stream, "arrivals", "target")
    own.add_argument("--table", choices=_STREAMS, required=True)
    own.add_argument(
        "--deliveries", help="for --table records: the Parquet log of delivered files"
    )
    own.add_argument("--files-per-batch", type=int)
    own = command(run)
    own.add_argument(
        "query",
        choices=sorted(named_queries()),
        metavar="query",
        help="one of: %(choices)s",
    )
    own.add_argument("data_dir")
    own.add_argument("--output", help="where a query that stores tables keeps them")
    own.add_argument("--save", help="a new folder for the result, as Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("deedmart").setLevel(logging.INFO)
    try:
        options.handler(SparkSession.getActiveSession() or get_session(), options)
    except DeedmartError as error:
        print(error, file=sys.stderr)
        return 1
    return 0
