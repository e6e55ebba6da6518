"""Releases too large to broadcast are merged correctly without shuffling most unaffected lines."""

from deedmart.plans.revisions import LineStore
from deedmart.session import MAX_BROADCAST_BYTES, unless_set
from deedmart.streaming.streams import REVISION_SCHEMA
from tests.builders import (
    to_multiset,
    line,
    make_raw_df,
    recorded_writes,
    make_revision,
    count_shuffled_rows,
)


def test_large_release_merge_shuffles_few_unaffected_lines(spark, tmp_path):
    store = LineStore(spark, str(tmp_path))
    keys = [*map(str, range(3000)), None]
    store.start(make_raw_df(spark, [line(key, "1") for key in keys] * 2))
    release_df = make_raw_df(
        spark, [make_revision(key, 7, price="2") for key in keys[:100]], REVISION_SCHEMA
    )
    with unless_set(
        spark,
        {MAX_BROADCAST_BYTES: "100", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        with recorded_writes() as writes:
            store.merge(release_df)
        assert count_shuffled_rows(writes[-1].rows) < 1500
    expected = {(key, "2"): 1 for key in keys[:100]} | {
        (key, "1"): 2 for key in keys[100:]
    }
    assert to_multiset(store.lines(), "id_mutation", "valeur_fonciere") == expected
