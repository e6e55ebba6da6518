"""Tests that streaming tables match their batch equivalents after each micro-batch and after mid-batch failures."""

from datetime import UTC, date, datetime

from deedmart.session import create_local_dataframe
from deedmart.streaming.models import (
    maintain_commune_dimension,
    maintain_fact,
    read_malformed_records,
    stage_extract_records,
)
from deedmart.streaming.monitors import monitor_load_quality, track_latest_revisions
from deedmart.streaming.streams import (
    LINE_SCHEMA,
    RECORD_SCHEMA,
    REVISION_SCHEMA,
    ROCKSDB_STATE_STORE_CONF,
    read_stream,
)
from tests.builders import (
    to_multiset,
    line,
    make_revision,
    build_star_schema,
    stopped_before_publishing,
    write_lines,
)

BATCHES = [
    [
        line("kept", ancien_code_commune="01901"),
        line("retracted"),
        line("late dwelling", kind=None),
        line(None),
    ],
    [
        line("retracted"),
        line("late dwelling", day="2019-01-01"),
        line("kept", kind=None, ancien_code_commune="01901"),
    ],
    [
        line("retracted", kind=None, ancien_code_commune=" "),
        line("undated", day=None, commune="01002"),
    ],
]


def write_and_read_stream(spark, tmp_path, rows, schema=LINE_SCHEMA):
    return read_stream(
        spark, write_lines(spark, tmp_path / "arrivals", rows, schema), schema
    )


def test_fact_inserts_and_retracts_sales(spark, tmp_path):
    target_path = str(tmp_path / "fact")
    all_lines = []
    for batch in BATCHES:
        stream_df = write_and_read_stream(spark, tmp_path, batch)
        all_lines = all_lines + batch
        if batch is BATCHES[1]:
            with stopped_before_publishing("table"):
                maintain_fact(stream_df, target_path)
        assert to_multiset(maintain_fact(stream_df, target_path)) == to_multiset(
            build_star_schema(spark, all_lines).fact
        )
    assert "RocksDB" in (tmp_path / "fact/checkpoint/offsets/0").read_text()
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_STORE_CONF)


def test_commune_dimension_is_idempotent_on_batch_replay(spark, tmp_path):
    target_path, all_lines = tmp_path / "communes", []
    for batch_id, batch in enumerate(BATCHES):
        stream_df = write_and_read_stream(spark, tmp_path, batch)
        all_lines = all_lines + batch
        assert to_multiset(
            maintain_commune_dimension(stream_df, str(target_path))
        ) == to_multiset(build_star_schema(spark, all_lines).communes)
        # Simulate a crash between writing the table and committing the batch to the checkpoint.
        for commit_file in (target_path / "checkpoint" / "commits").glob(
            f"*{batch_id}*"
        ):
            commit_file.unlink()


def test_load_quality_starts_empty_and_aggregates_by_utc_day(spark, tmp_path):
    target_path = str(tmp_path / "quality")
    (tmp_path / "arrivals").mkdir()
    assert monitor_load_quality(
        read_stream(spark, str(tmp_path / "arrivals"), LINE_SCHEMA), target_path
    ).isEmpty()

    overrides = {"loaded_at": datetime(2022, 3, 5, 23, 59, tzinfo=UTC), "commune": None}
    monitor_load_quality(
        write_and_read_stream(
            spark, tmp_path, [line(None, **overrides), line("a", day="?", **overrides)]
        ),
        target_path,
    )
    counts_df = monitor_load_quality(
        write_and_read_stream(
            spark, tmp_path, [line("b", "", day="2021-03-04", **overrides)]
        ),
        target_path,
    )
    assert to_multiset(counts_df) == {(date(2022, 3, 5), None, 3, 1, 1, 1, 1): 1}


def test_latest_revision_handles_split_versions_out_of_order_data_and_restart(
    spark, tmp_path
):
    def process_batch(rows):
        latest_df = track_latest_revisions(
            write_and_read_stream(spark, tmp_path, rows, REVISION_SCHEMA),
            str(tmp_path / "revisions"),
        )
        return set(
            to_multiset(
                latest_df,
                "id_mutation",
                "version_count",
                "withdrawn",
                "line_count",
                "valeur_fonciere",
            )
        )

    assert process_batch([make_revision("a", 9, price="5"), make_revision("b", 7)]) == {
        ("a", 1, False, 1, 5),
        ("b", 1, False, 1, 200000),
    }
    with stopped_before_publishing("table"):
        process_batch(
            [
                make_revision("a", 7, price="99"),
                make_revision("b", 8, withdrawn=True),
                make_revision(None, 8),
            ]
        )
    latest_revisions = process_batch(
        [make_revision("a", 9, price="6,5"), make_revision("b", 8)]
    )
    assert latest_revisions == {("a", 2, False, 2, 6.5), ("b", 2, True, 0, None)}


def test_stages_records_once_and_quarantines_malformed_records(spark, tmp_path):
    received_at = datetime(2022, 1, 1, tzinfo=UTC)
    target_path = str(tmp_path / "staged")
    deliveries_df = create_local_dataframe(
        spark,
        [
            (
                file_id,
                "mutations_01_2021.csv.gz",
                received_at,
                "valeur_fonciere,id_mutation",
            )
            for file_id in (1, 2)
        ],
        "file_id bigint, file_name string, received_at timestamp, header_line string",
    )

    def stage_records(*records):
        rows = [
            dict(zip(("row_id", "file_id", "line_text"), record, strict=True))
            for record in records
        ]
        staged_df = stage_extract_records(
            write_and_read_stream(spark, tmp_path, rows, RECORD_SCHEMA),
            deliveries_df,
            target_path,
        )
        return to_multiset(
            staged_df, "row_id", "id_mutation", "valeur_fonciere", "latitude"
        )

    assert (
        stage_records((1, 2, "1,repeated delivery"), (2, 9, "1,unknown delivery")) == {}
    )
    assert read_malformed_records(spark, target_path).isEmpty()
    assert stage_records((3, 1, '"1,5",a'), (4, 1, "1,"), (5, 1, "1,b,c")) == {
        (3, "a", 1.5, None): 1
    }
    assert stage_records((6, 1, '"1,5",a')) == {
        (3, "a", 1.5, None): 1,
        (6, "a", 1.5, None): 1,
    }
    assert to_multiset(read_malformed_records(spark, target_path)) == {
        (5, "mutations_01_2021.csv.gz", "1,b,c"): 1
    }
