"""Connected components of linked documents, labeled by their minimum document id."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedmart.operators.graphs import connected_components
from deedmart.operators.joins import join_lookup
from deedmart.session import get_max_group_rows
from deedmart.storage.scratch import CheckpointScope


def smallest_reachable(edges: DataFrame, scope: CheckpointScope) -> DataFrame:
    """Return (`doc_id`, `component_id`) for every node in the materialized (`left`, `right`) edges.

    Each task first contracts a bounded-size partition of the edges to star graphs. If there are multiple partitions,
    iterative joins then merge their stars. The result is checkpointed in `scope`.
    """
    num_partitions = max(
        1, math.ceil(edges.count() / get_max_group_rows(edges.sparkSession))
    )
    stars = scope.store(
        edges.repartition(num_partitions).mapInArrow(
            _contract_to_stars, "doc_id bigint, component_id bigint"
        )
    )
    if num_partitions == 1:
        return stars
    labels = scope.supersede(
        stars, connected_components(stars.toDF("source", "target"))
    )
    component_ids = labels.groupBy("component").agg(F.min("node").alias("component_id"))
    assignments = join_lookup(labels, component_ids, ["component"]).selectExpr(
        "node AS doc_id", "component_id"
    )
    return scope.supersede(labels, assignments)


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = node = parents[parent]
        return node

    for batch in batches:
        for edge in zip(
            batch["left"].to_pylist(), batch["right"].to_pylist(), strict=True
        ):
            min_root, max_root = sorted(map(find_root, edge))
            parents[max_root] = min_root
    nodes = list(parents)
    columns = [
        pa.array(ids, pa.int64()) for ids in (nodes, list(map(find_root, nodes)))
    ]
    yield pa.record_batch(columns, ["doc_id", "component_id"])
