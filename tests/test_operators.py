"""Test the generic operators against brute-force results, on both their direct and partitioned code paths."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, spark_partition_id

from deedmart.operators import neighbours
from deedmart.operators.clipping import clip_outliers
from deedmart.operators.graphs import connected_components, resolve_pointer_chains
from deedmart.operators.joins import join_groups, join_lookup
from deedmart.operators.neighbours import (
    EARTH_RADIUS_M,
    NeighbourSearch,
    find_nearest_earlier,
)
from deedmart.operators.ordering import first_with_runner_up, top_n, with_previous_row
from deedmart.operators.quantiles import (
    Quantile,
    aggregate,
    aggregate_overlapping,
    median,
    weighted_median,
)
from deedmart.operators.regression import fit_panel
from deedmart.session import create_local_dataframe
from deedmart.storage.scratch import checkpointed
from tests.builders import to_multiset, collect_as_dict


def make_checkpointed_df(spark, rows, schema):
    return checkpointed(create_local_dataframe(spark, rows, schema))


def test_clip_outliers_handles_large_groups(spark):
    groups = [
        ("equal", 100_001, 0),
        ("outlier", 100_001, 1),
        ("three deviations", 360_000, 40_000),
    ]
    df = create_local_dataframe(
        spark, groups, "name string, usual int, dear int"
    ).selectExpr(
        "name",
        "explode(concat(array_repeat(2000d, usual), array_repeat(9000d, dear))) AS price",
    )
    assert set(
        to_multiset(clip_outliers(checkpointed(df), ["name"], "price", 3.0))
    ) == {
        ("equal", 100_001, 100_001, 0, 2000, 2000),
        ("outlier", 100_002, 100_001, 1, 2000, 2000),
        ("three deviations", 400_000, 400_000, 0, 2000, 9000),
    }


def test_overlapping_groups_have_exact_quantiles(spark, either_scale):
    rng = random.Random(2)
    rows = [
        (rng.randrange(6), rng.choice([rng.gauss(0, 50), 7 + rng.random() / 1e6, None]))
        for _ in range(900)
    ]

    def explode_trailing_windows(df):
        return df.withColumn("month", expr("explode(sequence(month, month + 2))"))

    df = make_checkpointed_df(spark, rows, "month int, x double")
    measures = {"n": count("x"), "low": Quantile("x", 0.1), "middle": median("x")}
    result_df = aggregate_overlapping(
        df, ["month"], explode_trailing_windows, ["month"], **measures
    )
    assert result_df.count() == 8
    for month, *actual in result_df.collect():
        window_values = [
            x for start, x in rows if x is not None and start <= month <= start + 2
        ]
        assert actual == pytest.approx(
            [len(window_values), *np.quantile(window_values, [0.1, 0.5])], rel=1e-12
        )


def test_weighted_medians(spark, either_scale):
    groups = {
        "half": [(1.0, 0.1)] * 3 + [(9.0, 0.3)],
        "heavy": [(1.0, 1), (2.0, 1), (5.0, 3), (None, 9), (0.5, None)],
    }
    groups["one bin"] = [(1000 + step / 1000, 1.0) for step in range(101)]
    rows = [(name, *pair) for name, pairs in groups.items() for pair in pairs]
    df = make_checkpointed_df(spark, rows, "g string, x double, w double")
    assert collect_as_dict(weighted_median(df, ["g"], "x", "w"), "g", "x") == {
        "half": 5,
        "heavy": 5,
        "one bin": 1000.05,
    }


def test_quantiles_are_exact_for_any_distribution(spark, either_scale):
    rng = random.Random(1)
    groups = {
        "spread": [rng.lognormvariate(8, 2) for _ in range(1000)],
        "tight beside an outlier": [3000 + step * 1e-11 for step in range(400)]
        + [1e12],
        "two values": [1.0] * 50 + [4.0] * 50,
        "one value": [7.5] * 99,
        "extreme": [
            rng.choice([-1, 1]) * 10.0 ** rng.randrange(-20, 20) for _ in range(200)
        ],
        "only nulls": [None] * 40,
        "few": [2.0, None, 1.0],
        None: [float(rng.randrange(-9, 9)) for _ in range(61)],
    }
    df = make_checkpointed_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key string, x double",
    )
    fractions = {"lowest": 0.0, "tenth": 0.1, "middle": 0.5, "highest": 1.0}
    quantiles = {name: Quantile("x", fraction) for name, fraction in fractions.items()}
    actual = {
        key: stats
        for key, *stats in aggregate(
            df, ["key"], rows=count("*"), **quantiles
        ).collect()
    }

    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        non_null_values = [value for value in values if value is not None]
        expected = [
            (
                pytest.approx(np.quantile(non_null_values, fraction), rel=1e-15, abs=0)
                if non_null_values
                else None
            )
            for fraction in fractions.values()
        ]
        assert actual[key] == [len(values), *expected], key


def test_global_aggregate_returns_one_row_even_for_empty_input(spark, either_scale):
    df = make_checkpointed_df(
        spark, [(value, -value) for value in range(100)], "x int, y int"
    )
    assert to_multiset(aggregate(df, [], x=median("x"), y=median("y"))) == {
        (49.5, -49.5): 1
    }
    assert to_multiset(
        aggregate(df.filter("x < 0"), [], x=median("x"), n=count("*"))
    ) == {(None, 0): 1}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, either_scale, how):
    df = make_checkpointed_df(
        spark,
        [(key, 1) for key in ["hot", "hot", None, "absent", "b"] * 40],
        "key string, x int",
    )
    lookup_df = make_checkpointed_df(
        spark, [("hot", 1), ("hot", 2), ("b", 3), (None, 4)], "key string, y int"
    )
    assert to_multiset(join_lookup(df, lookup_df, ["key"], how)) == to_multiset(
        df.join(lookup_df, "key", how)
    )


def test_lookup_join_distributes_skewed_key_across_partitions(spark, as_if_huge):
    skewed_df = spark.range(0, 4800, numPartitions=24).selectExpr(
        "if(id < 0, 'cold', 'hot') AS key"
    )
    joined_df = join_lookup(
        skewed_df, make_checkpointed_df(spark, [("hot",)], "key string"), ["key"]
    )
    assert len(to_multiset(joined_df.select(spark_partition_id()))) > 1


def test_group_join_matches_null_keys_and_grand_totals(spark):
    left_df = create_local_dataframe(spark, [(None, 1), ("a", 2)], "key string, x int")
    right_df = create_local_dataframe(spark, [(None, 3), ("b", 4)], "key string, y int")
    assert set(to_multiset(join_groups(left_df, right_df, ["key"], "full"))) == {
        (None, 1, 3),
        ("a", 2, None),
        ("b", None, 4),
    }
    assert set(
        to_multiset(join_groups(left_df, right_df.agg(F.sum("y").alias("y")), []))
    ) == {(None, 1, 7), ("a", 2, 7)}


def test_rankings(spark):
    df = create_local_dataframe(
        spark, [("a", 5), ("a", 9), ("a", 9), ("a", 1), ("b", 2)], "key string, x int"
    )
    assert set(
        to_multiset(first_with_runner_up(df, ["key"], "x", descending=True))
    ) == {("a", 9, 9), ("b", 2, None)}
    assert set(to_multiset(top_n(df, [col("x")], 2))) == {(1, "a", 1), (2, "b", 2)}


def test_previous_row_crosses_partition_boundaries_but_not_keys(spark, either_scale):
    group_sizes = {"hot": 500, "pair": 2, "single": 1, None: 30}
    rows = [(key, step) for key, size in group_sizes.items() for step in range(size)]
    random.Random(2).shuffle(rows)
    result_df = with_previous_row(
        make_checkpointed_df(spark, rows, "key string, step int"), ["key"], ["step"]
    )
    assert to_multiset(result_df, "key", "step", "previous.step") == Counter(
        (k, n, n - 1 if n else None) for k, n in rows
    )


def test_pointer_resolution_handles_long_chains_and_cycles(spark):
    chain_edges = [(node, node + 1) for node in range(70)]
    cyclic_edges = [(100, 101), (101, 102), (102, 100), (103, 100), (104, 104)]
    result_df = resolve_pointer_chains(
        create_local_dataframe(
            spark, chain_edges + cyclic_edges, "node int, target int"
        )
    )
    assert set(to_multiset(result_df)) == {
        (node, 70, 70 - node) for node, _ in chain_edges
    } | {(node, None, None) for node, _ in cyclic_edges}


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    chain_edges = [(node, node + 1) for node in range(300)]
    star_edges = [(1000, leaf) for leaf in range(1001, 1200)]
    ring_edges = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges_df = create_local_dataframe(
        spark,
        [*chain_edges, *star_edges, *ring_edges, (5000, 5000), (6000, None)],
        "source int, target int",
    )
    nodes_by_component = defaultdict(set)
    for node, component in collect_as_dict(
        connected_components(edges_df), "node", "component"
    ).items():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=min) == [
        set(range(301)),
        set(range(1000, 1200)),
        {2000, 2001, 2002},
    ]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def haversine_distance(point_a, point_b):
    (lon_a, lat_a), (lon_b, lat_b) = (
        map(math.radians, point[3:]) for point in (point_a, point_b)
    )
    haversine = (
        math.sin((lat_a - lat_b) / 2) ** 2
        + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_a - lon_b) / 2) ** 2
    )
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(haversine))


def test_nearest_neighbours_in_dense_clusters_at_pole_and_across_antimeridian(
    spark, either_scale, monkeypatch
):
    for threshold_name in ("CROWD_SPOTS", "CHUNK_SPOTS", "LEAF_SPOTS"):
        monkeypatch.setattr(neighbours, threshold_name, 16)
    rng = random.Random(3)
    locations = [
        *[
            (1.44 + rng.gauss(0, 0.0002), 43.6 + rng.gauss(0, 0.0002))
            for _ in range(700)
        ],
        *[(1.44 + rng.gauss(0, 0.02), 43.6 + rng.gauss(0, 0.02)) for _ in range(200)],
        *[(1.44, 43.6)] * 150,
        *[
            (rng.choice([-1, 1]) * rng.uniform(179.99, 180), rng.uniform(-0.005, 0.005))
            for _ in range(40)
        ],
        *[(rng.uniform(-180, 180), rng.uniform(89.99, 90)) for _ in range(40)],
    ]
    points = [
        (i, rng.choice("aaab"), rng.randrange(-4, 12), *location)
        for i, location in enumerate(locations)
    ]
    # Simulate a new housing development next to the dense cluster, with all sales on the same day.
    points += [
        (len(locations) + i, "a", 9, 1.445 + rng.gauss(0, 0.0001), 43.601)
        for i in range(100)
    ]
    points_df = make_checkpointed_df(
        spark,
        points,
        "item int, kind string, day int, longitude double, latitude double",
    )
    neighbours_by_item = defaultdict(list)
    for row in sorted(
        find_nearest_earlier(
            points_df, NeighbourSearch(count=3, radius_m=1000.0, max_age_days=8)
        ).collect()
    ):
        neighbours_by_item[row.item].append(row)

    for point in points:
        candidate_distances = {
            other[0]: haversine_distance(point, other)
            for other in points
            if other[1] == point[1] and 1 <= point[2] - other[2] <= 8
        }
        expected = sorted(
            distance for distance in candidate_distances.values() if distance <= 1000
        )[:3]
        actual = neighbours_by_item[point[0]]
        assert [row.position for row in actual] == list(range(1, len(expected) + 1))
        assert len({row.neighbour for row in actual}) == len(actual)
        assert [row.distance_m for row in actual] == pytest.approx(expected, abs=1e-6)
        assert [candidate_distances[row.neighbour] for row in actual] == pytest.approx(
            expected, abs=1e-6
        )


def run_panel_fit(spark, rows):
    df = create_local_dataframe(
        spark,
        [("s", *row) for row in rows],
        "series string, unit int, year int, x double, y double",
    )
    return fit_panel(df, "series", "unit", "year", "y", ["x"])["s"]


def test_panel_fit_matches_least_squares_with_dummies(spark):
    rng = random.Random(4)
    rows = [
        (rng.randrange(12), rng.randrange(2020, 2024), rng.random(), rng.random())
        for _ in range(150)
    ]
    design_matrix = [
        [x, *(np.arange(2021, 2024) == year), *(np.arange(12) == unit)]
        for unit, year, x, _ in rows
    ]
    coefficients = np.linalg.lstsq(
        np.array(design_matrix, dtype=float), [row[3] for row in rows]
    )[0]
    fit = run_panel_fit(spark, rows)
    assert [
        fit.slopes["x"],
        *[fit.contrast(year, 2020) for year in (2021, 2022, 2023)],
    ] == pytest.approx(coefficients[:4])


def test_panel_fit_returns_none_for_unidentifiable_year_effects(spark):
    constant_x_rows = [(1, 2020, 4.1, 1.0), (1, 2021, 4.1, 1.5)]
    collinear_rows = [(2, 2020, 4.1, 1.0), (2, 2022, 4.7, 2.0)]
    disconnected_rows = [(3, 2023, 4.1, 9.0)]
    fit = run_panel_fit(spark, constant_x_rows + collinear_rows + disconnected_rows)
    assert [fit.contrast(year, 2020) for year in range(2019, 2024)] == [
        None,
        0,
        pytest.approx(0.5),
        None,
        None,
    ]
