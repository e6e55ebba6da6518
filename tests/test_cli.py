"""The command line, from a landing folder to exports."""

from pathlib import Path

import pytest

from deedmart.cli import main, named_queries
from tests.builders import BOUNDARY_LINES, write_gzip_extract, line, write_lines


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a command runner that expands `./` to `tmp_path` and returns the exit code and captured output."""

    def run_command(command):
        exit_code = main([arg.replace("./", f"{tmp_path}/") for arg in command.split()])
        return exit_code, "".join(capsys.readouterr())

    return run_command


def test_typical_workflow_succeeds(run, tmp_path):
    write_gzip_extract(tmp_path / "landing/mutations_01_2021.csv.gz", BOUNDARY_LINES)
    for command, expected in [
        ("explore ./landing", "lines_per_transfer"),
        ("ingest ./landing ./raw --replace-redelivered", "loaded"),
        ("select ./raw --departments 01 --years 2020 2021 --save ./selected", "false"),
        ("build ./selected ./warehouse --prix-m2-max 15000", "deduplicated"),
        ("check ./warehouse", "accepted_values"),
        ("figures ./warehouse", "804000.5"),
        (
            "measure ./warehouse --by libelle --where annee 2021 --where annee 2022",
            "494000.0",
        ),
        ("report monthly_sales ./warehouse", "September"),
        (
            "export ./warehouse ./exports --format csv",
            "type_bien_key,libelle,ordre_affichage",
        ),
    ]:
        exit_code, output = run(command)
        assert exit_code == 0 and expected in output, command


def test_failed_check_exits_with_error(run, tmp_path):
    write_gzip_extract(
        tmp_path / "landing/mutations_01_2021.csv.gz",
        [*BOUNDARY_LINES, line("undated sale", day=None)],
    )
    for command in (
        "validate ./landing",
        "refresh ./landing ./warehouse ./exports",
        "check ./warehouse",
    ):
        exit_code, output = run(command)
        assert exit_code == 1 and "fct_mutation.date_key.not_null" in output, command
    assert "undated sale" in output


@pytest.mark.parametrize(
    "command",
    [
        "explore ./none",
        "ingest ./none ./raw",
        "figures ./none",
        "export ./none ./out",
        "run wide_sales ./none",
    ],
)
def test_missing_input_exits_with_error(run, command):
    exit_code, output = run(command)
    assert exit_code == 1 and "No " in output


def test_every_named_query_is_documented():
    catalogue = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in named_queries() if f"`{name}`" not in catalogue] == []


def test_runs_named_queries_and_streams(spark, run, tmp_path):
    write_lines(spark, tmp_path / "mutation_lines.parquet", BOUNDARY_LINES)
    assert run("run fact_sales ./ --output ./tables --save ./result")[0] == 0
    assert spark.read.parquet(str(tmp_path / "result")).count() == 6
    assert (tmp_path / "tables" / "fct_mutation").exists()
    exit_code, output = run(
        "stream ./mutation_lines.parquet ./communes --table communes"
    )
    assert exit_code == 0 and "Gamma" in output
