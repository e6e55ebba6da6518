"""Tests for warehouse builds, exports and refreshes, including failed checks and interrupted runs."""

import csv
import math

import pytest
from pyspark.sql.functions import col, lit, when

from deedmart.datasets import LINES, table_path
from deedmart.errors import CheckFailedError, MissingInputError
from deedmart.models.fact import fact_sales
from deedmart.models.rules import THRESHOLDS, Rules
from deedmart.models.star import (
    DIM_COMMUNE,
    DIM_DATE,
    FACT_TABLE,
    MARTS,
    DIM_PROPERTY_TYPE,
)
from deedmart.plans import queries
from deedmart.plans.catalog import build_catalog_statements, publish_warehouse
from deedmart.plans.export import export_star, read_export
from deedmart.plans.quarantine import quarantine_incomplete_sales
from deedmart.plans.refresh import (
    refresh_warehouse,
    refreshed_sales,
    validate_each_extract,
)
from deedmart.plans.scenarios import rebuild_with_rules
from deedmart.plans.warehouse import Warehouse
from deedmart.session import MAX_GROUP_ROWS, create_local_dataframe, unless_set
from deedmart.sources.deliveries import LandingFolder
from deedmart.sources.raw_table import ingest_extracts
from deedmart.storage.files import HadoopFileSystem
from deedmart.storage.table import Table
from tests.builders import (
    BOUNDARY_LINES,
    to_multiset,
    collect_as_dict,
    write_gzip_extract,
    line,
    make_raw_df,
    recorded_scans,
    recorded_writes,
    count_shuffled_rows,
    build_star_schema,
    stopped_before_publishing,
    write_lines,
)

RULE_SET_SCHEMA = "rule_set_id bigint, surface_bati_min double, prix_m2_min double, prix_m2_max double"


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_failed_fact_check_blocks_only_downstream_models(spark, tmp_path, warehouse):
    source_path = write_lines(spark, tmp_path / "lines", BOUNDARY_LINES)
    assert warehouse.build(source_path).checks.passed

    write_lines(
        spark, tmp_path / "lines", [line("nowhere", day="2025-01-01", commune=None)]
    )
    with stopped_before_publishing(FACT_TABLE):
        warehouse.build(source_path)
    assert warehouse.star().fact.count() == 6
    assert [version.number for version in warehouse.edition().values()] == [1, 1, 1, 1]

    build_result = warehouse.build(source_path, Rules(prix_m2_max=25000))
    assert set(to_multiset(build_result.summary())) == {
        ("stg_mutations", 18, 0, 0, True),
        (FACT_TABLE, 8, 15, 1, True),
        (DIM_COMMUNE, 4, 3, 0, True),
        (DIM_DATE, 1826, 3, 0, False),
        (DIM_PROPERTY_TYPE, 2, 3, 0, False),
    }
    stored_star = warehouse.star()
    assert (stored_star.fact.count(), stored_star.dates.count(), stored_star.rules) == (
        8,
        1461,
        Rules(prix_m2_max=25000),
    )


def test_figures_are_read_only_and_require_existing_warehouse(
    spark, tmp_path, warehouse
):
    with pytest.raises(MissingInputError):
        warehouse.figures()
    with pytest.raises(MissingInputError):
        export_star(warehouse, str(tmp_path / "exports"))
    warehouse.load(write_lines(spark, tmp_path / "lines", BOUNDARY_LINES))
    original_paths = sorted(tmp_path.rglob("*"))
    row_counts = {name: len(df.collect()) for name, df in warehouse.figures().items()}
    assert row_counts == {
        "control_figures": 1,
        "median_by_year_type": 4,
        "top_communes": 0,
    }
    assert sorted(tmp_path.rglob("*")) == original_paths


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_exports_round_trip_and_overwrite_previous_exports(
    spark, tmp_path, awkward_dir, warehouse, file_format
):
    export_dir = tmp_path / "exports"
    for source_path in (
        table_path(awkward_dir, LINES),
        write_lines(spark, tmp_path / "no lines", []),
    ):
        warehouse.load(source_path)
        report = {
            row.table_name: row
            for row in export_star(warehouse, str(export_dir), file_format).collect()
        }
        assert list(report) == list(MARTS)
        for name, mart_df in warehouse.star().marts.items():
            expected_rows = to_multiset(mart_df)
            assert (
                to_multiset(
                    read_export(
                        spark, str(export_dir / name), file_format, mart_df.schema
                    )
                )
                == expected_rows
            )
            assert report[name].row_count == expected_rows.total()
            assert (
                report[name].size_bytes
                == sum(
                    path.stat().st_size for path in (export_dir / name).glob("part-*")
                )
                > 0
            )
            if file_format == "csv":
                assert report[name].header == ",".join(mart_df.columns)
            else:
                assert (
                    spark.read.parquet(
                        str(export_dir / name / "*.snappy.parquet")
                    ).dtypes
                    == mart_df.dtypes
                )


def test_exported_csv_is_readable_by_other_tools(spark, tmp_path, warehouse):
    # Synthetic names, each covering a different CSV quoting case.
    names = {
        "001": ' "É", \\ ',
        "002": "a\nb",
        "003": "a\rb",
        "004": "a\r\nb",
        "005": "",
        "006": None,
        "#7": "x",
    }
    lines = [line(code, commune=code, nom_commune=name) for code, name in names.items()]
    warehouse.load(write_lines(spark, tmp_path / "lines", lines))
    export_star(warehouse, str(tmp_path), "csv")
    (path,) = (tmp_path / DIM_COMMUNE).glob("part-*")
    with path.open(encoding="utf-8", newline="") as csv_file:
        assert {
            row["commune_key"]: row["nom_commune"] for row in csv.DictReader(csv_file)
        } == names | {"006": ""}
    assert (
        '005,005,"",00,2021-03-05' in path.read_text()
        and "006,006,,00," in path.read_text()
    )
    exported_df = read_export(
        spark, str(path.parent), "csv", warehouse.star().communes.schema
    )
    assert collect_as_dict(exported_df, "commune_key", "nom_commune") == names


def test_refresh_recovers_from_interruption_and_exports_only_when_checks_pass(
    spark, tmp_path, warehouse
):
    def refresh():
        return refresh_warehouse(
            str(tmp_path / "landing"), warehouse, str(tmp_path / "exports")
        )

    def list_export_files():
        return sorted(path for path in (tmp_path / "exports").rglob("part-*"))

    write_gzip_extract(
        tmp_path / "landing/mutations_01_2021.csv.gz",
        [line("a"), line("a", kind=None), line("split")],
    )
    with stopped_before_publishing(DIM_DATE):
        refresh()
    assert not list_export_files()
    assert collect_as_dict(refreshed_sales(refresh()), "id_mutation", "exported") == {
        "a": True,
        "split": True,
    }
    valid_export_files = list_export_files()
    assert {path.parent.name for path in valid_export_files} == set(MARTS)

    write_gzip_extract(
        tmp_path / "landing/mutations_01_2022.csv.gz",
        [line("split"), line("undated", day="soon")],
    )
    assert collect_as_dict(refreshed_sales(refresh()), "id_mutation", "exported") == {
        "a": False,
        "undated": False,
    }
    assert list_export_files() == valid_export_files


def test_each_extract_is_validated_independently(spark, tmp_path):
    write_gzip_extract(
        tmp_path / "mutations_01_2021.csv.gz", [line("a"), line("a", kind=None)]
    )
    write_gzip_extract(
        tmp_path / "mutations_01_2022.csv.gz", [line("a", nom_commune=None)]
    )
    write_gzip_extract(tmp_path / "mutations_01_2023.csv.gz", [])
    report_df = validate_each_extract(LandingFolder(spark, str(tmp_path))).orderBy(
        "file_name"
    )
    assert [
        (row.sale_count, row.failed_check_names) for row in report_df.collect()
    ] == [
        (1, []),
        (
            1,
            [
                "dim_commune.nom_commune.not_null",
                "fct_mutation.valeur_fonciere.deduplicated",
            ],
        ),
        (0, []),
    ]


def test_each_run_splits_sales_between_published_and_quarantine_tables(spark, tmp_path):
    published_table, quarantine_table = (
        Table(spark, str(tmp_path / name)) for name in ("published", "held")
    )
    lines = [
        line("whole"),
        line("empty code", commune=""),
        line("both", day="2021-02-30", commune=None),
    ]
    violations_df = quarantine_incomplete_sales(
        make_raw_df(spark, lines), published_table, quarantine_table
    )
    assert set(to_multiset(violations_df)) == {
        ("both", "date_key", "2021-02-30", 200000),
        ("both", "commune_key", None, 200000),
    }
    assert to_multiset(published_table.read()) + to_multiset(
        quarantine_table.read().drop("missing")
    ) == to_multiset(build_star_schema(spark, lines).fact)

    quarantine_incomplete_sales(
        make_raw_df(spark, [line("both")]), published_table, quarantine_table
    )
    assert (published_table.read().count(), quarantine_table.read().count()) == (1, 0)


@pytest.fixture
def rule_tables(spark, tmp_path):
    return [Table(spark, str(tmp_path / name)) for name in ("facts", "index")]


def test_stored_fact_matches_full_rebuild_for_each_rule_set(spark, rule_tables):
    lines_df = build_star_schema(spark, BOUNDARY_LINES).lines
    rule_sets = {
        1: {"surface_bati_min": 5},
        2: {"prix_m2_max": 3000},
        3: {"prix_m2_min": 9, "prix_m2_max": 1},
    }
    rule_sets[4] = {"prix_m2_min": -math.inf, "prix_m2_max": math.inf}
    rows = [
        (rule_set_id, *map(overrides.get, THRESHOLDS))
        for rule_set_id, overrides in rule_sets.items()
    ]
    report_df = rebuild_with_rules(
        lines_df, create_local_dataframe(spark, rows, RULE_SET_SCHEMA), *rule_tables
    )
    assert set(to_multiset(report_df, "rule_set_id", "gained", "lost")) == {
        (1, 1, 1),
        (2, 0, 3),
        (3, 0, 6),
        (4, 2, 0),
    }
    for rule_set_id, overrides in rule_sets.items():
        expected_df = fact_sales(lines_df, Rules(**overrides))
        assert to_multiset(
            rule_tables[0].read([str(rule_set_id)]), *expected_df.columns
        ) == to_multiset(expected_df)


def test_facts_for_few_rule_sets_are_written_without_shuffle(spark, rule_tables):
    rule_sets_df = create_local_dataframe(
        spark, [(i, None, None, 20_000.0 + i / 999) for i in range(12)], RULE_SET_SCHEMA
    )
    with recorded_writes() as writes:
        rebuild_with_rules(
            build_star_schema(spark, BOUNDARY_LINES).lines, rule_sets_df, *rule_tables
        )
    (fact_write,) = [
        write for write in writes if write.path.startswith(rule_tables[0].path)
    ]
    assert (count_shuffled_rows(fact_write.rows), rule_tables[0].read().count()) == (
        0,
        12 * 6,
    )
    assert fact_write.sorted_from_parts > 12


def test_facts_for_many_rule_sets_are_complete(spark, rule_tables):
    rule_sets_df = create_local_dataframe(
        spark, [(i, None, None, 20_000.0 + i / 999) for i in range(30)], RULE_SET_SCHEMA
    )
    report_df = rebuild_with_rules(
        build_star_schema(spark, BOUNDARY_LINES).lines, rule_sets_df, *rule_tables
    )
    assert collect_as_dict(report_df, "rule_set_id", "sale_count") == dict.fromkeys(
        range(30), 6
    )


def test_equivalent_rule_sets_share_fact_partitions(spark, rule_tables):
    thresholds = [(None, None, None), (9.0, math.nan, None), (None, None, 3000.0)]
    rule_sets_df = create_local_dataframe(
        spark, [(i, *thresholds[i % 3]) for i in range(10_001)], RULE_SET_SCHEMA
    )
    report_df = rebuild_with_rules(
        build_star_schema(spark, BOUNDARY_LINES).lines, rule_sets_df, *rule_tables
    )
    assert collect_as_dict(report_df, "rule_set_id", "sale_count") == {
        i: 3 if i % 3 == 2 else 6 for i in range(10_001)
    }
    assert rule_tables[0].current().parts.keys() == {"0", "2"}
    assert to_multiset(rule_tables[1].read(), "fact_id") == {(0,): 6668, (2,): 3333}


@pytest.mark.parametrize(
    ("sale_count", "passes"), [(25, 3), (4, 4)], ids=["all large", "one small"]
)
def test_large_facts_are_validated_and_aggregated_in_few_scans(
    spark, rule_tables, sale_count, passes
):
    lines_df = build_star_schema(
        spark, [line(str(i), str(100_000 + 100 * i)) for i in range(1, 31)]
    ).lines
    rule_sets_df = create_local_dataframe(
        spark,
        [(1, None, None, None), (2, None, None, 1000.0 + sale_count)],
        RULE_SET_SCHEMA,
    )
    with unless_set(spark, {MAX_GROUP_ROWS: "20"}), recorded_scans() as scans:
        report = to_multiset(
            rebuild_with_rules(lines_df, rule_sets_df, *rule_tables),
            "rule_set_id",
            "sale_count",
            "median_prix_m2",
        )
    assert report == {
        (1, 30, 1015.5): 1,
        (2, sale_count, 1000 + (sale_count + 1) / 2): 1,
    }
    assert {scans[path] for path in rule_tables[0].read().inputFiles()} == {passes}


@pytest.mark.parametrize("price", [299.0, 3001.0, None, math.nan])
def test_stored_price_outside_overridden_bounds_blocks_publishing(
    spark, rule_tables, monkeypatch, price
):
    fact_table = rule_tables[0]
    original_draft = rule_tables[0].draft
    # Inject a fault: corrupt one sale's price as it is written to the table.
    corrupted_price = when(col("id_mutation") == "plain", price).otherwise(
        col("prix_m2")
    )
    monkeypatch.setattr(
        fact_table,
        "draft",
        lambda df, part: original_draft(
            df.withColumn("prix_m2", corrupted_price), part
        ),
    )
    rule_sets_df = create_local_dataframe(
        spark, [(1, None, None, 3000.0)], RULE_SET_SCHEMA
    )
    with pytest.raises(CheckFailedError):
        rebuild_with_rules(
            build_star_schema(spark, BOUNDARY_LINES).lines, rule_sets_df, *rule_tables
        )
    assert not any(table.exists() for table in rule_tables)


@pytest.mark.parametrize(
    "lines", [[], [line(None), line("twice"), line("twice"), line("no price", None)]]
)
def test_every_rule_set_is_reported_when_input_has_no_valid_sales(
    spark, rule_tables, lines
):
    rule_sets_df = create_local_dataframe(
        spark, [(1, None, None, None), (2, 0.0, 0.0, math.inf)], RULE_SET_SCHEMA
    )
    report_df = rebuild_with_rules(
        build_star_schema(spark, lines).lines, rule_sets_df, *rule_tables
    )
    assert to_multiset(report_df) == {
        (1, 0, 0, 0, None, None): 1,
        (2, 0, 0, 0, None, None): 1,
    }


def test_read_queries_do_not_modify_warehouse(spark, tmp_path):
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "output")
    read_queries = [
        queries.control_figures,
        queries.check_suite,
        queries.export_star_parquet,
        queries.export_star_csv,
    ]
    write_lines(
        spark,
        tmp_path / f"{LINES}.parquet",
        [*BOUNDARY_LINES, line("nowhere", commune=None)],
    )
    for query in read_queries:
        with pytest.raises(MissingInputError):
            query(spark, data_dir, output_dir)

    queries.build_star(spark, data_dir, output_dir, Rules(prix_m2_max=3000))
    tables = Warehouse(spark, f"{output_dir}/warehouse").tables
    figures_df, *_ = [query(spark, data_dir, output_dir) for query in read_queries]
    assert figures_df.first().sale_count == 4
    assert [table.current().number for table in tables.values()] == [1, 1, 0, 0]

    fact_df = tables[FACT_TABLE].read()
    tables[FACT_TABLE].replace(
        fact_df.union(
            fact_df.filter("id_mutation = 'plain'").withColumn("prix_m2", lit(1.0))
        )
    )
    assert set(
        to_multiset(
            queries.check_suite(spark, data_dir, output_dir).filter("NOT passed"),
            "rule",
            "column_name",
        )
    ) == {
        ("not_null", "commune_key"),
        ("unique", "id_mutation"),
        ("unique", "mutation_key"),
        ("bounds", "prix_m2"),
    }


def test_catalog_and_exports_expose_only_current_snapshot(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's a warehouse"))
    export_dir = tmp_path / "exports"
    publish_warehouse(
        warehouse,
        write_lines(spark, tmp_path / "first", BOUNDARY_LINES),
        str(export_dir),
    )
    write_gzip_extract(
        tmp_path / "landing/mutations_01_2021.csv.gz", [line("a"), line("a", kind=None)]
    )
    write_gzip_extract(
        tmp_path / "landing/mutations_02_2021.csv.gz", [line("b", commune="02001")]
    )
    ingest_extracts(spark, str(tmp_path / "landing"), str(tmp_path / "raw"))
    assert publish_warehouse(
        warehouse, str(tmp_path / "raw"), str(export_dir)
    ).collect() == [
        ("staging.stg_mutations", 3, 600_000, None),
        ("marts.fct_mutation", 2, 400_000, 2),
        ("marts.dim_commune", 2, None, 2),
        ("marts.dim_date", 365, None, 365),
        ("marts.dim_type_bien", 1, None, 1),
    ]
    assert {path.name for path in export_dir.iterdir()} == set(MARTS)
    assert [spark.sql(f"SELECT * FROM {name}").count() for name in MARTS] == [
        2,
        2,
        365,
        1,
    ]

    spark.sql("DROP TABLE marts.fct_mutation")
    for statement in (
        max((tmp_path / "it's a warehouse/catalog").glob("*.sql"))
        .read_text()
        .splitlines()
    ):
        spark.sql(statement)
    assert spark.newSession().table("marts.fct_mutation").count() == 2


def test_publish_avoids_redundant_scans_of_fact_and_exports(spark, tmp_path, warehouse):
    source_path = write_lines(spark, tmp_path / "lines", BOUNDARY_LINES)
    export_dir = str(tmp_path / "exports")
    with recorded_scans() as scans:
        publish_warehouse(warehouse, source_path, export_dir)
    # The fact is scanned once for its two derived dimensions, once for the export and once through the catalog.
    assert {scans[path] for path in warehouse.star().fact.inputFiles()} == {3}
    assert sum(count for path, count in scans.items() if export_dir in path) == len(
        MARTS
    )
    assert (
        f"marts.{FACT_TABLE} (mutation_key STRING,"
        in build_catalog_statements(warehouse)[-1]
    )


@pytest.mark.parametrize(
    "lines",
    [
        [],
        [
            line("undated", day=None, commune=None),
            line(None),
            *[line("twice", kind="Appartement")] * 2,
        ],
        [
            line("undated", day="soon"),
            *[
                line(day, day=day, kind="Appartement")
                for day in ("2019-12-31", "2022-1-1")
            ],
        ],
    ],
    ids=["empty", "no dated sale", "an undated type"],
)
def test_published_marts_match_models_on_edge_cases(spark, tmp_path, warehouse, lines):
    report_df = publish_warehouse(
        warehouse,
        write_lines(spark, tmp_path / "lines", lines),
        str(tmp_path / "exports"),
    )
    exported_counts = collect_as_dict(report_df, "relation", "exported_rows")
    for name, model_df in build_star_schema(spark, lines).marts.items():
        published_df = spark.table(f"marts.{name}")
        expected_rows = to_multiset(model_df)
        assert (
            published_df.dtypes,
            to_multiset(published_df),
            exported_counts[f"marts.{name}"],
        ) == (model_df.dtypes, expected_rows, expected_rows.total())


@pytest.mark.parametrize("moves", [1, 4, 6, 7])
def test_interrupted_export_never_mixes_snapshots_or_appears_complete(
    spark, tmp_path, warehouse, monkeypatch, moves
):
    export_dir = tmp_path / "exports"
    original_move = HadoopFileSystem.move
    allowed_moves = iter(range(moves))

    def move_or_fail(fs, source, target):
        if next(allowed_moves, None) is None:
            raise RuntimeError("simulated stop")
        original_move(fs, source, target)

    warehouse.load(write_lines(spark, tmp_path / "lines", BOUNDARY_LINES))
    export_star(warehouse, str(export_dir))
    previous_files = set(export_dir.rglob("part-*"))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated stop"
    ):
        patch.setattr(HadoopFileSystem, "move", move_or_fail)
        export_star(warehouse, str(export_dir))
    remaining_files = set(export_dir.rglob("part-*"))
    assert not (export_dir / FACT_TABLE).exists() and (
        remaining_files <= previous_files or remaining_files.isdisjoint(previous_files)
    )

    export_star(warehouse, str(export_dir))
    assert {path.name for path in export_dir.iterdir()} == set(MARTS)
