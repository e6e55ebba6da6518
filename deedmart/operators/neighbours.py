"""Exact geospatial k-nearest-neighbour search over a trailing window of days.

A fixed grid compares all pairs of points in a dense cell. Four optimizations keep the work per point small:

* Points with the same kind, coordinates and day form one *location*, searched once and capped at a few candidates.
* Dense cells are subdivided until each fits in one task.
* Each cell is searched with a k-d tree, so pairs of locations are never materialized or shuffled.
* A location probes other cells only if its cell boundary is closer than its k-th neighbour. The denser the
  points, the smaller that search radius (`reach`).

Cells are cubes in Earth-centred Cartesian coordinates, so the poles and the date line need no special case.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    least,
    pmod,
    posexplode,
    row_number,
    sort_array,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from deedmart.operators.joins import join_lookup
from deedmart.operators.sizing import fits_broadcast
from deedmart.storage.scratch import checkpointed, new_scratch_path
from deedmart.storage.table import Table

EARTH_RADIUS_M = 6_371_000
# Top-level cells span at least this many search radii, so that few of their locations lie near a boundary.
TOP_CELL_RADII = 32
# Ratio of cell side lengths between consecutive levels. Sides are powers of two, so cells nest exactly.
REFINEMENT_FACTOR = 4
MIN_SIDE_M = 2.0**-20
# Cells with more locations than this are subdivided.
CROWD_SPOTS = 100_000
# Approximate number of query locations per chunk in the cross-cell search.
CHUNK_SPOTS = 100_000
# Query batch size for k-d tree traversal, and the in-window candidate count at which a node counts as a leaf.
LOCATIONS_PER_BATCH = 2048
LEAF_SPOTS = 12
# Covers floating-point error in the coordinates, which is about a nanometre.
TOLERANCE_M = 1e-7

_LOCATION_KEYS = ["kind", "longitude", "latitude", "day"]
_CELL_KEYS = ["kind", "side", "cell_x", "cell_y", "cell_z"]
_AXES = {
    "x": f"{EARTH_RADIUS_M} * cos(radians(latitude)) * cos(radians(longitude))",
    "y": f"{EARTH_RADIUS_M} * cos(radians(latitude)) * sin(radians(longitude))",
    "z": f"{EARTH_RADIUS_M} * sin(radians(latitude))",
}
# In-cell results are partitioned so that later steps read only what they need. A location goes to the first matching
# partition: it probes other cells, its item list may be truncated, it is a candidate for other cells, or it is done.
_ASKING = "asking"
_FULL = "full"
_OFFERED = "offered"
_DONE = "done"


@dataclass(frozen=True)
class NeighbourSearch:
    """Parameters for finding `count` points at most `radius_m` away and 1 to `max_age_days` days older."""

    count: int
    radius_m: float
    max_age_days: int

    @property
    def top_side(self) -> float:
        """The side length of top-level cells, in metres."""
        return 2.0 ** math.ceil(math.log2(TOP_CELL_RADII * max(self.radius_m, 1000)))


def find_nearest_earlier(points: DataFrame, search: NeighbourSearch) -> DataFrame:
    """Find each point's nearest earlier points of the same kind, by great-circle distance.

    `points` has the columns `item`, `kind`, `day` (an integer), `longitude` and `latitude`, and is read twice.
    The result has `item`, `position` (1-based), `neighbour` (the other point's item) and `distance_m`.
    Neighbours with identical coordinates are ordered most recent first.
    """
    locations = checkpointed(
        _group_by_location(points.dropna(subset=_LOCATION_KEYS), search.count)
    )
    levels = _build_grid_levels(locations, search)
    boundary_distance = least(
        *[
            expr(f"side / 2 - abs({_AXES[axis]} - (cell_{axis} + 0.5d) * side)")
            for axis in _AXES
        ]
    )
    search_radius = expr(
        f"coalesce(get(found, {search.count - 1}).chord, {search.radius_m}d) + {TOLERANCE_M}d"
    )
    # An item list can only have been truncated if it is at the size limit.
    may_be_truncated = F.size("items") == search.count
    # The chord limit, the search radius and the candidate filter each add one tolerance to the radius.
    is_cross_cell_candidate = boundary_distance < search.radius_m + 4 * TOLERANCE_M
    partition = (
        when(boundary_distance <= search_radius, _ASKING)
        .when(may_be_truncated, _FULL)
        .when(is_cross_cell_candidate, _OFFERED)
        .otherwise(_DONE)
    )
    in_cell_results = Table(
        points.sparkSession, new_scratch_path(points.sparkSession, "searched")
    )
    in_cell_results.replace(_search_own_cells(locations, levels, search), partition)

    queries = _with_cartesian_coordinates(in_cell_results.read([_ASKING])).withColumn(
        "reach", search_radius
    )
    candidates = _with_cartesian_coordinates(
        in_cell_results.read([_ASKING, _FULL, _OFFERED])
    ).withColumn("depth", boundary_distance)
    nearest_expr = f"if(more IS NULL, found, slice(sort_array(concat(found, more)), 1, {search.count})) AS found"
    merged = queries.join(
        _search_other_cells(queries, candidates, levels, search), _LOCATION_KEYS, "left"
    )
    merged = checkpointed(merged.selectExpr(*_LOCATION_KEYS, "items", nearest_expr))

    def read_results(*partitions: str) -> DataFrame:
        return in_cell_results.read(partitions).select(*merged.columns).union(merged)

    exploded_results = (
        read_results(_OFFERED, _DONE)
        .where(~may_be_truncated)
        .select(explode("items").alias("item"), "found")
    )
    capped_locations = checkpointed(
        read_results(_FULL).where(may_be_truncated).drop("items")
    )
    joined_results = join_lookup(points, capped_locations, _LOCATION_KEYS).select(
        "item", "found"
    )
    return (
        exploded_results.union(joined_results)
        .select("item", posexplode("found"))
        .selectExpr(
            "item",
            "pos + 1 AS position",
            "col.item AS neighbour",
            f"2 * {EARTH_RADIUS_M}d * asin(col.chord / 2 / {EARTH_RADIUS_M}d) AS distance_m",
        )
        .where(f"distance_m <= {search.radius_m}d")
    )


def _group_by_location(points: DataFrame, count: int) -> DataFrame:
    """Collect `items` per kind, coordinates and day. They tie as neighbours, so only `count` are needed."""
    return (
        points.withColumn(
            "place",
            row_number().over(Window.partitionBy(*_LOCATION_KEYS).orderBy("item")),
        )
        .where(f"place <= {count}")
        .withColumn(
            "items", collect_list("item").over(Window.partitionBy(*_LOCATION_KEYS))
        )
        .where("place = 1")
        .select(*_LOCATION_KEYS, sort_array("items").alias("items"))
    )


def _with_cartesian_coordinates(locations: DataFrame) -> DataFrame:
    """Add Cartesian coordinates in metres, which are cheaper to recompute than to store."""
    return locations.withColumns(
        {axis: expr(axis_expr) for axis, axis_expr in _AXES.items()}
    )


def _assign_grid_cells(locations: DataFrame, side_expr: str) -> DataFrame:
    """Assign each location to a grid cell of the given side length, using its Cartesian coordinates."""
    with_side = locations.withColumn("side", expr(side_expr))
    return with_side.withColumns(
        {f"cell_{axis}": expr(f"floor({axis} / side)") for axis in _AXES}
    )


def _join_cells(rows: DataFrame, cells: DataFrame, how: str = "inner") -> DataFrame:
    return rows.join(
        broadcast(cells) if fits_broadcast(cells) else cells, _CELL_KEYS, how
    )


def _build_grid_levels(
    locations: DataFrame, search: NeighbourSearch
) -> list[DataFrame]:
    """Return each level's non-empty cells with their `first` and `last` day. Only `split` cells have children."""
    has_distinct_coords = " OR ".join(f"min({axis}) < max({axis})" for axis in _AXES)
    should_split = expr(
        f"count(*) > {CROWD_SPOTS} AND ({has_distinct_coords}) AND side > {MIN_SIDE_M}d AS split"
    )
    with_coords = remaining = _with_cartesian_coordinates(locations)
    levels, side = [], search.top_side
    while True:
        cells = _assign_grid_cells(remaining, f"{side}d").groupBy(*_CELL_KEYS)
        levels.append(
            checkpointed(
                cells.agg(
                    F.min("day").alias("first"),
                    F.max("day").alias("last"),
                    should_split,
                )
            )
        )
        dense_cells = levels[-1].where("split")
        if dense_cells.isEmpty():
            return levels
        remaining = _join_cells(
            _assign_grid_cells(with_coords, f"{side}d"), dense_cells, "left_semi"
        )
        side = side / REFINEMENT_FACTOR


def _build_neighbour_schema(locations: DataFrame, columns: list[str]) -> StructType:
    """Build a schema of `columns` plus `found`, an array of neighbour structs whose field order is the sort order."""
    neighbour_type = StructType.fromDDL("chord double, age bigint").add(
        "item", locations.schema["items"].dataType.elementType
    )
    return StructType([locations.schema[name] for name in columns]).add(
        "found", ArrayType(neighbour_type)
    )


def _search_own_cells(
    locations: DataFrame, levels: list[DataFrame], search: NeighbourSearch
) -> DataFrame:
    """Assign each location to its leaf cell and add its nearest neighbours within that cell as `found`."""
    assigned = _assign_grid_cells(
        _with_cartesian_coordinates(locations), f"{search.top_side}d"
    )
    for cells in levels[:-1]:
        with_split_flag = _join_cells(
            assigned, cells.where("split").select(*_CELL_KEYS, "split"), "left"
        )
        assigned = _assign_grid_cells(
            with_split_flag, f"if(split, side / {REFINEMENT_FACTOR}, side)"
        ).drop("split")
    columns = [*_CELL_KEYS, "longitude", "latitude", "day", "items"]
    schema = _build_neighbour_schema(assigned, columns)
    neighbours_field = to_arrow_schema(schema).field("found")

    def search_cell(cell_locations: pa.Table) -> pa.Table:
        return cell_locations.select(columns).append_column(
            neighbours_field,
            _find_k_nearest(
                cell_locations, cell_locations, np.inf, search, neighbours_field.type
            ),
        )

    return assigned.groupBy(*_CELL_KEYS).applyInArrow(search_cell, schema)


def _search_other_cells(
    queries: DataFrame,
    locations: DataFrame,
    levels: list[DataFrame],
    search: NeighbourSearch,
) -> DataFrame:
    """Return the query locations that have neighbours within `reach` in other cells, with those neighbours as `more`."""
    probes = checkpointed(
        reduce(DataFrame.union, _generate_cell_probes(queries, levels, search))
    )
    probe_aggs = [
        ceil(F.count("*") / CHUNK_SPOTS).alias("chunks"),
        F.max("reach").alias("longest"),
    ]
    probed_cells = checkpointed(probes.groupBy(*_CELL_KEYS).agg(*probe_aggs))
    chunk = pmod(xxhash64(*_LOCATION_KEYS), "chunks").alias("chunk")
    chunked_queries = _with_cartesian_coordinates(
        _join_cells(probes, probed_cells).select(*probes.columns, chunk)
    )
    candidates = (
        _join_cells(locations, probed_cells)
        .where(f"depth <= longest + {TOLERANCE_M}d")
        .withColumn("chunk", expr("explode(sequence(0, chunks - 1))"))
        .select(*_CELL_KEYS, "chunk", "day", "items", *_AXES)
    )
    schema = _build_neighbour_schema(locations, _LOCATION_KEYS)
    neighbours_field = to_arrow_schema(schema).field("found")

    def search_chunk(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        neighbours = _find_k_nearest(
            query_table,
            candidate_table,
            query_table["reach"].to_numpy(),
            search,
            neighbours_field.type,
        )
        return query_table.select(_LOCATION_KEYS).append_column(
            neighbours_field, neighbours
        )

    cogrouped = chunked_queries.groupBy(*_CELL_KEYS, "chunk").cogroup(
        candidates.groupBy(*_CELL_KEYS, "chunk")
    )
    matches = cogrouped.applyInArrow(search_chunk, schema).where("size(found) > 0")
    return matches.groupBy(*_LOCATION_KEYS).agg(
        flatten(collect_list("found")).alias("more")
    )


def _generate_cell_probes(
    locations: DataFrame, levels: list[DataFrame], search: NeighbourSearch
) -> Iterator[DataFrame]:
    """For each level, pair each location with the other leaf cells within its `reach` that overlap its time window."""
    cell_key = f"struct({', '.join(_CELL_KEYS)})"
    axis_distances = [
        f"greatest(abs({axis} - (cell_{axis} + 0.5d) * side) - side / 2, 0d)"
        for axis in _AXES
    ]
    in_radius = "sqrt({}) <= reach".format(
        " + ".join(f"{distance} * {distance}" for distance in axis_distances)
    )
    in_window = f"first < day AND last >= day - {search.max_age_days}"
    probes = locations.selectExpr(
        *_LOCATION_KEYS,
        *_AXES,
        "reach",
        f"{cell_key} AS home",
        f"{search.top_side}d AS side",
    )
    for level, cells in enumerate(levels):
        for axis in _AXES:
            name, (first, last) = f"cell_{axis}", (
                f"floor(({axis} {sign} reach) / side)" for sign in "-+"
            )
            if level:
                first = f"greatest({first}, {name} * {REFINEMENT_FACTOR})"
                last = f"least({last}, ({name} + 1) * {REFINEMENT_FACTOR} - 1)"
            probes = probes.withColumn(
                name, expr(f"explode(sequence({first}, {last}))")
            )
        probes = _join_cells(probes.where(in_radius), cells).where(in_window)
        yield probes.where(f"NOT split AND {cell_key} != home").select(
            *_CELL_KEYS, "longitude", "latitude", "day", "reach"
        )
        probes = (
            probes.where("split")
            .drop("first", "last", "split")
            .withColumn("side", col("side") / REFINEMENT_FACTOR)
        )


class _KDTreeLevel(NamedTuple):
    """One k-d tree level. Node `i` holds `members[bounds[i]:bounds[i + 1]]`, oldest first, within its bounding box."""

    members: np.ndarray
    bounds: np.ndarray
    low: np.ndarray
    high: np.ndarray
    # Prefix sum: the number of members before each position that go to their node's right child.
    moved: np.ndarray


def _build_kd_tree(coords: np.ndarray) -> list[_KDTreeLevel]:
    """Split each node at the median of its widest axis. `coords` has one row per axis, with candidates oldest first."""
    size = coords.shape[1]
    ranks = np.array([np.argsort(np.lexsort((*coords, axis))) for axis in coords])
    levels, members, bounds = [], np.arange(size), np.array([0, size])
    while True:
        low, high = (
            ufunc.reduceat(coords[:, members], bounds[:-1], axis=1)
            for ufunc in (np.minimum, np.maximum)
        )
        nodes = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        sort_keys = nodes * size + ranks[(high - low).argmax(axis=0)[nodes], members]
        midpoints = (bounds[:-1] + bounds[1:]) // 2
        in_right_child = sort_keys >= np.sort(sort_keys)[midpoints][nodes]
        levels.append(
            _KDTreeLevel(
                members, bounds, low, high, np.append(0, np.cumsum(in_right_child))
            )
        )
        if np.diff(bounds).max() <= LEAF_SPOTS:
            return levels
        members, bounds = members[
            np.argsort(2 * nodes + in_right_child, kind="stable")
        ], np.union1d(bounds, midpoints)


def _find_candidate_pairs(
    tree: list[_KDTreeLevel],
    query_coords: np.ndarray,
    window: np.ndarray,
    radii: np.ndarray,
    count: int,
) -> Iterator[np.ndarray]:
    """Yield two-row arrays of (query, candidate) index pairs that may be nearest neighbours.

    A query's time `window` is a contiguous range of members in every node. Any node with at least `count` of them
    caps the query's entry in `radii`, in place, at the distance to its farthest corner, which prunes other nodes.
    """
    query_idx = np.arange(len(radii))
    nodes = np.zeros(len(radii), np.intp)
    for level in tree:
        coords = query_coords.take(query_idx, axis=1)
        low_offsets = level.low.take(nodes, axis=1) - coords
        high_offsets = coords - level.high.take(nodes, axis=1)
        sizes = window[1] - window[0]
        np.minimum.at(
            radii,
            query_idx,
            np.where(
                sizes >= count,
                _euclidean_norm(np.minimum(low_offsets, high_offsets)),
                np.inf,
            ),
        )
        in_range = (sizes > 0) & (
            _euclidean_norm(np.maximum(low_offsets, high_offsets).clip(0))
            <= radii[query_idx]
        )
        # Candidates with identical coordinates tie on distance, so only the most recent are needed.
        is_single_point = (level.low == level.high).all(axis=0)[nodes]
        is_leaf = is_single_point | (sizes <= LEAF_SPOTS)
        pair_counts = np.where(is_single_point, np.minimum(sizes, count), sizes) * (
            in_range & is_leaf
        )
        positions = np.arange(pair_counts.sum()) + np.repeat(
            window[1] - np.cumsum(pair_counts), pair_counts
        )
        yield np.array([query_idx.repeat(pair_counts), level.members[positions]])

        to_expand = np.flatnonzero(in_range & ~is_leaf)
        query_idx = query_idx[to_expand]
        nodes = nodes[to_expand]
        window = window.take(to_expand, axis=1)
        start = level.bounds[nodes]
        stop = level.bounds[nodes + 1]
        right_counts = level.moved[window] - level.moved[start]
        window = np.hstack([window - right_counts, (start + stop) // 2 + right_counts])
        query_idx = np.tile(query_idx, 2)
        nodes = np.append(2 * nodes, 2 * nodes + 1)


def _euclidean_norm(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(sum(component * component for component in vectors))


def _find_k_nearest(
    queries: pa.Table,
    candidates: pa.Table,
    radii: float | np.ndarray,
    search: NeighbourSearch,
    result_type: pa.DataType,
) -> pa.ChunkedArray:
    """Return each query's nearest candidate items within its time window and radius, as lists of type `result_type`."""
    if not len(candidates):
        return pa.chunked_array([[[]] * len(queries)], result_type)
    item_lists = candidates["items"].combine_chunks()
    items = item_lists.flatten()
    parent_idx = item_lists.value_parent_indices().to_numpy()
    query_coords, candidate_coords = (
        np.array([table[axis].to_numpy() for axis in _AXES])
        for table in (queries, candidates)
    )
    query_days, candidate_days = (
        table["day"].to_numpy().astype(np.int64) for table in (queries, candidates)
    )
    # Distance ties are broken in favour of the candidate that comes later in this order.
    order = np.lexsort(
        (
            -np.arange(len(parent_idx)),
            *candidate_coords[:, parent_idx],
            candidate_days[parent_idx],
        )
    )
    candidate_coords = candidate_coords.take(parent_idx[order], axis=1)
    candidate_days = candidate_days[parent_idx[order]]
    tree = _build_kd_tree(candidate_coords)
    window = np.searchsorted(
        candidate_days, [query_days - search.max_age_days, query_days]
    )
    radii = np.minimum(radii, np.full(len(queries), search.radius_m + TOLERANCE_M))
    results = []

    for start in range(0, len(queries), LOCATIONS_PER_BATCH):
        batch = slice(start, start + LOCATIONS_PER_BATCH)
        batch_coords = query_coords[:, batch].copy()
        batch_radii = radii[batch]
        query_idx, candidate_idx = np.hstack(
            list(
                _find_candidate_pairs(
                    tree, batch_coords, window[:, batch], batch_radii, search.count
                )
            )
        )
        chords = _euclidean_norm(
            batch_coords.take(query_idx, axis=1)
            - candidate_coords.take(candidate_idx, axis=1)
        )
        selected = np.flatnonzero(chords <= batch_radii[query_idx])
        selected = selected[
            np.lexsort(
                (-candidate_idx[selected], chords[selected], query_idx[selected])
            )
        ]
        selected = selected[
            np.arange(len(selected))
            - np.searchsorted(query_idx[selected], query_idx[selected])
            < search.count
        ]
        query_idx = query_idx[selected]
        candidate_idx = candidate_idx[selected]
        field_arrays = [
            chords[selected],
            query_days[batch][query_idx] - candidate_days[candidate_idx],
            items.take(order[candidate_idx]),
        ]
        neighbours = pa.StructArray.from_arrays(
            field_arrays, fields=list(result_type.value_type)
        )
        results.append(
            pa.ListArray.from_arrays(
                np.searchsorted(query_idx, np.arange(len(batch_radii) + 1)),
                neighbours,
                result_type,
            )
        )
    return pa.chunked_array(results, result_type)
