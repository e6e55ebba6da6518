"""Test that each data quality check passes on a valid star schema and detects the defect it targets."""

import pytest
from pyspark.sql.functions import expr, lit

from deedmart.errors import CheckFailedError
from deedmart.models.star import StoredStar
from deedmart.quality.audits import control_figures
from deedmart.quality.checks import check_deduplicated
from deedmart.quality.profile import profile_source, unreadable_lines
from deedmart.quality.suite import CHECKS, run_checks
from deedmart.storage.scratch import checkpointed
from tests.builders import (
    BOUNDARY_LINES,
    to_multiset,
    collect_as_dict,
    line,
    make_raw_df,
    build_star_schema,
)


@pytest.fixture(scope="module")
def star(spark):
    derived_star = build_star_schema(spark, BOUNDARY_LINES)
    return StoredStar(
        *map(checkpointed, derived_star.marts.values()), lambda: derived_star.lines
    )


def test_valid_star_schema_passes_all_24_checks(star):
    report = run_checks(star)
    assert (len(report.failures), report.passed) == (24, True)


def test_corrupted_star_schema_fails_every_check(star):
    def corrupt_table(df, drop_condition):
        filtered_df = df.filter(f"NOT ({drop_condition})")
        null_row_df = df.limit(1).select(
            *[lit(None).cast(dtype).alias(name) for name, dtype in df.dtypes]
        )
        return checkpointed(filtered_df.union(filtered_df).union(null_row_df))

    invalid_types_df = star.types.withColumn("libelle", lit("Garage"))
    corrupted_star = StoredStar(
        corrupt_table(
            star.fact.withColumn(
                "prix_m2", expr("prix_m2 + if(prix_m2 > 300, 0.01, -0.01)")
            ),
            "false",
        ),
        corrupt_table(star.communes, "commune_key = '01002'"),
        corrupt_table(star.dates, "annee > 2021"),
        corrupt_table(invalid_types_df, "type_bien_key = 'Maison'"),
        lambda: star.lines,
    )
    report = run_checks(corrupted_star)
    assert report.failed() == list(CHECKS)
    failure_counts = {
        check.name: count for check, count in report.failures.items() if count > 1
    }
    assert failure_counts == {
        "fct_mutation.mutation_key.unique": 6,
        "fct_mutation.id_mutation.unique": 6,
        "fct_mutation.date_key.relationships": 8,
        "fct_mutation.commune_key.relationships": 4,
        "fct_mutation.type_bien_key.relationships": 6,
        "fct_mutation.prix_m2.bounds": 5,
        "dim_date.date_key.unique": 365,
        "dim_commune.commune_key.unique": 3,
    }
    foreign_key_check = next(
        check
        for check in CHECKS
        if check.name == "fct_mutation.commune_key.relationships"
    )
    assert to_multiset(foreign_key_check.offenders(corrupted_star), "id_mutation") == {
        ("lowest",): 2,
        ("with cellar",): 2,
    }
    with pytest.raises(CheckFailedError, match="dim_type_bien.libelle.accepted_values"):
        report.raise_if_failed()


def test_deduplication_check_fails_on_equal_totals_and_passes_on_empty_fact(spark):
    single_line_star = build_star_schema(
        spark,
        [line("a", "100000.1"), line("b", "100000.2"), line("not a sale", kind=None)],
    )
    assert to_multiset(
        check_deduplicated(single_line_star.lines, single_line_star.fact)
    ) == {(200000.3, 200000.3, 0): 1}
    assert check_deduplicated(
        single_line_star.lines, single_line_star.fact.filter("false")
    ).isEmpty()


def test_control_figures(star):
    assert list(control_figures(star).first()) == pytest.approx(
        [17, 6, 1564000.5, 1004000.5, 55.77686, 1]
    )


def test_profiling_logs_missing_columns_without_failing(spark, caplog):
    profile_df = profile_source(
        make_raw_df(spark, BOUNDARY_LINES).drop("type_local", "nombre_lots")
    )
    metrics = collect_as_dict(
        profile_df.filter("section IN ('volume', 'type')"), "label", "amount"
    )
    assert metrics == {
        "lines": 18,
        "transfers": 13,
        "lines_per_transfer": 18 / 13,
        "(non bâti)": 18,
    }
    assert "type_local, nombre_lots" in caplog.text


def test_unreadable_lines_report_unparseable_columns(spark):
    raw_df = make_raw_df(
        spark, [line("sound", price=None), line("two", price="", day="2021-13-01")]
    )
    assert collect_as_dict(unreadable_lines(raw_df), "id_mutation", "unreadable") == {
        "two": {"date_mutation": "2021-13-01", "valeur_fonciere": ""}
    }
