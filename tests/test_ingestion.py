"""Test gzip file ingestion: schema drift, malformed records, reruns, interruptions and redeliveries."""

import pytest

from deedmart.errors import MissingInputError, StorageError
from deedmart.sources import deliveries
from deedmart.sources.deliveries import LandingFolder
from deedmart.sources.inventory import redelivery_changes, select_extracts
from deedmart.sources.raw_table import RawTable, open_source
from tests.builders import (
    to_multiset,
    collect_as_dict,
    write_gzip_extract,
    line,
    stopped_before_publishing,
)

FIRST = "mutations_01_2021.csv.gz"
SECOND = "mutations_2A_2022.csv.gz"


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing folder"


@pytest.fixture
def landed(spark, folder):
    return lambda: LandingFolder(spark, str(folder))


@pytest.fixture
def raw(spark, tmp_path):
    return RawTable(spark, str(tmp_path / "raw"))


def ids(lines_df):
    return sorted(
        transfer_id
        for (transfer_id,) in to_multiset(lines_df, "id_mutation").elements()
    )


def test_matches_columns_by_name_and_preserves_extra_fields(folder, landed):
    write_gzip_extract(
        folder / FIRST,
        'id_mutation,code_postal,nom_commune,id_mutation\na,01000," É, ""b"" \\",twice\nb,"",,\n',
    )
    write_gzip_extract(
        folder / SECOND,
        "\N{BYTE ORDER MARK}remarque,code_postal,id_mutation\r\nseen,20000,c\r\n",
    )
    lines_df = landed().lines()
    assert set(
        to_multiset(
            lines_df,
            "id_mutation",
            "code_postal",
            "nom_commune",
            "departement",
            "millesime",
        )
    ) == {
        ("a", "01000", ' É, "b" \\', "01", 2021),
        ("b", None, None, "01", 2021),
        ("c", "20000", None, "2A", 2022),
    }
    assert collect_as_dict(lines_df, "id_mutation", "extra_fields") == {
        "a": {},
        "b": {},
        "c": {"remarque": "seen"},
    }


def test_splitting_file_into_blocks_drops_only_header(folder, landed, monkeypatch):
    monkeypatch.setattr(deliveries, "LINES_PER_DEAL", 7)
    write_gzip_extract(
        folder / FIRST, "\n".join(["id_mutation", *["a", "id_mutation", "b"] * 20])
    )
    assert to_multiset(landed().lines(), "id_mutation") == {
        ("a",): 20,
        ("id_mutation",): 20,
        ("b",): 20,
    }


def test_ingestion_reports_every_file_and_quarantines_malformed_records(
    folder, landed, raw
):
    # The last four records are intentionally malformed.
    write_gzip_extract(
        folder / "monday" / FIRST,
        'id_mutation,latitude\na,1\na,1\nb\nc,1,2\n"d,1\n\n',
        received=2,
    )
    write_gzip_extract(folder / "tuesday" / FIRST, "id_mutation\nlater", received=3)
    write_gzip_extract(folder / f"{SECOND}.tmp", "id_mutation\npartial")
    (folder / SECOND).touch()
    assert set(
        to_multiset(
            raw.ingest(landed()),
            "file_name",
            "status",
            "lines_accepted",
            "lines_rejected",
        )
    ) == {
        (FIRST, "loaded", 2, 4),
        (FIRST, "already_present", 0, 0),
        (f"{SECOND}.tmp", "ignored", 0, 0),
        (SECOND, "empty", 0, 0),
    }
    assert ids(raw.lines()) == ["a", "a"]
    assert collect_as_dict(
        raw.rejected(), "rejected_text", "file_name"
    ) == dict.fromkeys(["b", "c,1,2", '"d,1', ""], FIRST)


def test_ingestion_is_idempotent_across_reruns_and_restarts(folder, landed, raw):
    write_gzip_extract(folder / FIRST, [line("a")])
    report = to_multiset(raw.ingest(landed()))
    version = raw.table.current()
    assert (to_multiset(raw.ingest(landed())), raw.table.current()) == (report, version)

    write_gzip_extract(folder / SECOND, [line("b")])
    write_gzip_extract(folder / FIRST, [line("changed under a known name")], received=5)
    with stopped_before_publishing("raw"):
        raw.ingest(landed())
    assert ids(raw.lines()) == ["a"]
    assert collect_as_dict(raw.ingest(landed()), "file_name", "status") == {
        FIRST: "already_present",
        SECOND: "loaded",
    }
    assert ids(raw.lines()) == ["a", "b"]


def test_redelivery_atomically_replaces_only_matching_extract(folder, landed, raw):
    write_gzip_extract(
        folder / FIRST, [line("removed"), line("repriced"), line("same", "1000")]
    )
    write_gzip_extract(folder / SECOND, [line("other")])
    raw.ingest(landed())
    other_files = raw.lines([SECOND]).inputFiles()

    write_gzip_extract(
        folder / "again" / FIRST,
        [line("added"), line("repriced", "1"), line("same", "1000,00")],
        received=2,
    )
    with stopped_before_publishing("raw"):
        raw.replace_redelivered(landed())
    assert ids(raw.lines()) == ["other", "removed", "repriced", "same"]
    assert (raw.replace_redelivered(landed()), raw.replace_redelivered(landed())) == (
        [FIRST],
        [],
    )
    assert ids(raw.lines()) == ["added", "other", "repriced", "same"]
    assert raw.lines([SECOND]).inputFiles() == other_files
    assert {row[0]: row[3:] for row in to_multiset(redelivery_changes(landed()))} == {
        FIRST: (3, 3, 1, 1, 1),
        SECOND: (1, 1, 0, 0, 0),
    }

    write_gzip_extract(folder / "header only" / FIRST, [], received=3)
    raw.replace_redelivered(landed())
    assert ids(raw.lines()) == ["other"]


def test_selection_reads_only_requested_extracts(folder, landed, raw):
    write_gzip_extract(folder / FIRST, [line("a"), line("a"), line(None)])
    write_gzip_extract(folder / SECOND, [line("b")])
    raw.ingest(landed())
    selection = select_extracts(raw, ["01"], [2020, 2021])
    assert set(to_multiset(selection.summary)) == {
        ("01", 2020, False, 0, 0),
        ("01", 2021, True, 3, 1),
    }
    assert [FIRST in path for path in selection.lines.inputFiles()] == [True]
    with pytest.raises(MissingInputError):
        select_extracts(raw, ["1"], [2021])


def test_file_id_is_inferred_only_from_single_file_partitions(folder, landed):
    for path in (f"file_id=7/{FIRST}", f"file_id=8/{FIRST}", f"file_id=8/{SECOND}"):
        write_gzip_extract(folder / path, [])
    names_by_id = collect_as_dict(landed().log, "file_id", "file_name")
    assert (len(names_by_id), names_by_id[7], 8 in names_by_id) == (3, FIRST, False)


def test_invalid_gzip_error_names_extract_and_unrelated_files_are_ignored(
    folder, landed
):
    folder.mkdir()
    (folder / "notes.csv.gz").write_text("plain text")
    assert to_multiset(landed().log, "status") == {("ignored",): 1}
    (folder / FIRST).write_text("plain text, though long enough to hold a gzip header")
    with pytest.raises(StorageError, match=FIRST):
        landed()


def test_raises_when_no_extract_exists(spark, folder, landed, raw):
    with pytest.raises(MissingInputError):
        open_source(spark, str(folder))
    write_gzip_extract(folder / f"{FIRST}.tmp", [line("a")])
    with pytest.raises(MissingInputError):
        open_source(spark, str(folder))
    with pytest.raises(MissingInputError):
        raw.ingest(landed())
