"""Test the nearest comparables of real sales against brute-force pairwise distances."""

import numpy as np
import pytest

from deedmart.definitions import sql_definition
from deedmart.operators.neighbours import NeighbourSearch, find_nearest_earlier
from deedmart.reports.queries import nearest_comparables
from deedmart.session import create_local_dataframe
from deedmart.storage.scratch import checkpointed
from tests.builders import (
    to_multiset,
    recorded_writes,
    sum_operator_metric,
    count_shuffled_rows,
)
from tests.comparison import run_sql


def test_comparables_are_the_five_nearest_candidates(spark, data_dir):
    all_pairs_query = f"""
        with sales as (from ({sql_definition("fact_sales")}) where abs(latitude) <= 90 and abs(longitude) <= 180)
        select
            a.id_mutation, b.id_mutation as comparable_id, b.prix_m2 as comparable_prix_m2,
            2 * 6371000 * asin(sqrt(least(1,
                sin(radians(a.latitude - b.latitude) / 2) ^ 2
                + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ^ 2
            ))) as metres,
            row_number() over (partition by a.id_mutation order by metres) as position
        from sales as a
        join sales as b on a.type_bien_key = b.type_bien_key and a.date_key - b.date_key between 1 and 365
        where metres <= 1000"""
    candidates = run_sql(all_pairs_query, data_dir).to_pandas()
    actual = nearest_comparables(spark, data_dir).toArrow().to_pandas()
    assert len(actual) == (candidates.position <= 5).sum()

    # Candidates tied on distance may appear in any order, so compare ranks and IDs separately.
    for join_keys in (
        ["id_mutation", "position"],
        ["id_mutation", "comparable_id", "comparable_prix_m2"],
    ):
        matched = actual.merge(candidates, on=join_keys, validate="one_to_one")
        assert len(matched) == len(actual) and np.allclose(
            matched.distance_m, matched.metres, rtol=0, atol=1e-6
        )


def test_dense_search_shuffles_fewer_rows_than_it_returns(spark):
    source_df = spark.range(6000, numPartitions=2).selectExpr(
        "id AS item",
        "'a' AS kind",
        "id % 300 AS day",
        "2 + rand(1) / 99 AS longitude",
        "48 + rand(7) / 99 AS latitude",
    )
    with recorded_writes() as writes:
        result_df = checkpointed(
            find_nearest_earlier(
                checkpointed(source_df),
                NeighbourSearch(count=5, radius_m=2000.0, max_age_days=365),
            )
        )
    assert (
        sum(count_shuffled_rows(write.rows) for write in writes)
        < result_df.count()
        == 5 * (6000 - 20)
    )


def test_cell_interior_points_are_scanned_once_after_search(spark):
    source_df = spark.range(2000, numPartitions=2).selectExpr(
        "id AS item",
        "'a' AS kind",
        "id % 300 AS day",
        "2 + rand(1) / 2 AS longitude",
        "48 + rand(7) / 2 AS latitude",
    )
    points_df = checkpointed(source_df)
    with recorded_writes() as writes:
        checkpointed(
            find_nearest_earlier(
                points_df, NeighbourSearch(count=5, radius_m=500.0, max_age_days=365)
            )
        )
    # Four full scans: group points by location, size the cells, search them and build the output.
    assert (
        4 * 2000
        < sum(sum_operator_metric(write.rows, "FileScan") for write in writes)
        < 5 * 2000
    )


@pytest.mark.parametrize(
    "place", [(2.1, 48.1), (0.0, 0.0)], ids=["inside a cell", "at its edge"]
)
def test_handles_duplicate_points_nulls_and_no_valid_points(spark, place):
    rows = [(0, "a", 1, *place), *[(item, "a", 2, *place) for item in (1, 1, 2, 3)]]
    rows += [(4, None, 2, *place), (5, "a", None, *place), (6, "a", 2, None, None)]
    points_df = checkpointed(
        create_local_dataframe(
            spark,
            rows,
            "item int, kind string, day int, longitude double, latitude double",
        )
    )
    search = NeighbourSearch(count=2, radius_m=1000.0, max_age_days=365)
    assert to_multiset(find_nearest_earlier(points_df, search)) == {
        (1, 1, 0, 0.0): 2,
        (2, 1, 0, 0.0): 1,
        (3, 1, 0, 0.0): 1,
    }
    assert find_nearest_earlier(points_df.where("item > 3"), search).isEmpty()
