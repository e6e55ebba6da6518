"""Tests for incremental releases: out-of-order delivery, replays, interrupted runs and rolling year retention."""

import pytest

from deedmart.models.fact import fact_sales
from deedmart.models.staging import stage_lines
from deedmart.plans.revisions import (
    LineStore,
    get_fact_changes,
    refresh_fact,
    roll_window,
)
from deedmart.storage.table import Table
from deedmart.streaming.streams import REVISION_SCHEMA
from tests.builders import (
    to_multiset,
    line,
    make_raw_df,
    recorded_scans,
    recorded_writes,
    make_revision,
    build_star_schema,
    stopped_before_publishing,
)

INITIAL_LINES = [
    *[
        line(name)
        for name in (
            "corrected",
            "withdrawn",
            "restored",
            "doubled",
            "republished",
            None,
        )
    ],
    line("corrected", kind=None, millesime=2022),
    line("untouched", "100000", day="2023-01-01", millesime=2023),
]
RELEASES = {
    7: [
        make_revision("corrected", 7, price="210000"),
        make_revision("withdrawn", 7),
        make_revision("restored", 7, withdrawn=True),
    ],
    8: [
        make_revision("withdrawn", 8),
        make_revision("withdrawn", 8, withdrawn=True),
        *[make_revision("doubled", 8)] * 2,
    ],
    9: [
        make_revision("corrected", 9, price="220000"),
        make_revision("restored", 9),
        make_revision("republished", 9),
        make_revision("new", 9, price="150000", day="2026-02-01", millesime=2026),
        make_revision(None, 9),
    ],
}
# Each scenario is a sequence of runs; each tuple holds the release months processed in one run.
RELEASE_ORDERS = [[(7, 8, 9)], [(7,), (8,), (9,), (8,)], [(9,), (8,), (7,)]]


def releases(spark, *months):
    return make_raw_df(
        spark,
        [revision for month in months for revision in RELEASES[month]],
        REVISION_SCHEMA,
    )


@pytest.fixture
def store(spark, tmp_path):
    line_store = LineStore(spark, str(tmp_path / "lines"))
    line_store.start(make_raw_df(spark, INITIAL_LINES))
    return line_store


@pytest.mark.parametrize("merges", RELEASE_ORDERS)
def test_merge_is_order_independent_and_idempotent(spark, store, merges):
    untouched_partition = store.table.current().parts["2023"]
    for months in merges:
        store.merge(releases(spark, *months))
    assert to_multiset(store.lines(), "id_mutation", "valeur_fonciere") == {
        ("corrected", "220000"): 1,
        ("restored", "200000"): 1,
        ("doubled", "200000"): 2,
        ("republished", "200000"): 1,
        ("new", "150000"): 1,
        ("untouched", "100000"): 1,
        (None, "200000"): 1,
    }
    assert store.table.current().parts["2023"] == untouched_partition


def test_merge_scans_target_partition_once_and_deletes_stale_lines_from_others(
    spark, store
):
    (target_file,) = store.table.read(["2021"]).inputFiles()
    with recorded_scans() as scans:
        store.merge(releases(spark, 8, 9))
    assert scans[target_file] == 1
    assert store.years() == [2021, 2023, 2026]
    line_counts = to_multiset(store.lines(), "id_mutation")
    assert [
        line_counts[(mutation_id,)]
        for mutation_id in ("corrected", "doubled", "withdrawn", None)
    ] == [1, 2, 0, 1]


def test_interrupted_merge_leaves_lines_unchanged(spark, store):
    original_rows = to_multiset(store.lines())
    with stopped_before_publishing("lines"):
        store.merge(releases(spark, 7))
    assert to_multiset(store.lines()) == original_rows


@pytest.mark.parametrize("merges", RELEASE_ORDERS)
def test_roll_window_is_independent_of_release_order(spark, tmp_path, store, merges):
    fact_table, calendar_table = (
        Table(spark, str(tmp_path / name)) for name in ("fact", "calendar")
    )
    for months in merges:
        store.merge(releases(spark, *months))
        with stopped_before_publishing("fact"):
            roll_window(store, fact_table, calendar_table)
    expected_rows = {
        (2021, False, 6, 0, None, None),
        (2023, True, 1, 1, 1000, 100),
        (2026, True, 1, 1, 1500, 150),
    }
    version = store.table.current()
    assert (
        set(to_multiset(roll_window(store, fact_table, calendar_table)))
        == expected_rows
    )
    assert store.table.current() == version
    assert (
        store.years(),
        fact_table.read().count(),
        calendar_table.read().count(),
    ) == ([2023, 2026], 2, 1461)


@pytest.mark.parametrize("merges", RELEASE_ORDERS)
def test_refresh_fact_matches_full_rebuild_and_reports_net_changes(
    spark, tmp_path, store, merges
):
    fact_table, log_table = (
        Table(spark, str(tmp_path / name)) for name in ("fact", "log")
    )
    fact_table.replace(build_star_schema(spark, INITIAL_LINES).fact)
    with stopped_before_publishing("fact"):
        refresh_fact(fact_table, log_table, releases(spark, 7, 8, 9))
    assert get_fact_changes(fact_table, log_table).isEmpty()

    for months in [*merges, merges[0]]:
        refresh_fact(fact_table, log_table, releases(spark, *months))
    store.merge(releases(spark, 7, 8, 9))
    assert to_multiset(fact_table.read()) == to_multiset(
        fact_sales(stage_lines(store.lines()))
    )
    assert sorted(
        to_multiset(
            get_fact_changes(fact_table, log_table),
            "id_mutation",
            "change",
            "old_price",
            "new_price",
        ).elements()
    ) == [
        ("corrected", "update", 200000, 220000),
        ("doubled", "delete", 200000, None),
        ("new", "insert", None, 150000),
        ("withdrawn", "delete", 200000, None),
    ]
    assert get_fact_changes(
        fact_table, log_table, since_version=fact_table.current().number
    ).isEmpty()


def test_line_store_writes_partitions_without_sorting(spark, tmp_path):
    store = LineStore(spark, str(tmp_path / "lines"))
    with recorded_writes() as writes:
        store.start(make_raw_df(spark, INITIAL_LINES))
        store.merge(releases(spark, 9))
        store.retire()
    num_partitions = len(store.table.version(2).parts)
    store_writes = [
        write for write in writes if write.path.startswith(store.table.path)
    ]
    assert [num_partitions < write.sorted_from_parts for write in store_writes] == [
        True
    ] * 3
