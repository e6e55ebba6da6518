"""Iterative, join-based graph algorithms. Both operators need a logarithmic number of iterations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from deedmart.operators.joins import HotKeys, join_lookup
from deedmart.storage.scratch import CheckpointScope


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve (`node`, `target`) pointers, at most one per node, to the terminal node of each chain.

    Returns (`node`, `target`, `hops`); `target` and `hops` are null if the chain leads to a cycle. Uses pointer
    jumping: each iteration self-joins the previous paths, doubling the distance covered.
    """
    with CheckpointScope(pointers.sparkSession) as checkpoints:
        paths = checkpoints.store(
            pointers.selectExpr("node", "target", "1L AS hops", "false AS ended")
        )
        previous_unresolved_count = None
        while True:
            next_paths = paths.selectExpr(
                "node AS target", "struct(target, hops, ended) AS onward"
            )
            extended_paths = join_lookup(
                paths, next_paths, ["target"], "left"
            ).selectExpr(
                "node",
                "coalesce(onward.target, target) AS target",
                "hops + coalesce(onward.hops, 0) AS hops",
                "coalesce(onward.ended, true) AS ended",
            )
            paths = checkpoints.supersede(paths, extended_paths)
            unresolved_count = paths.filter("NOT ended").count()
            # An acyclic chain has a node at every distance from its end, so the count stalls only on cycles.
            if unresolved_count in (0, previous_unresolved_count):
                result_exprs = [
                    "if(ended, target, NULL) AS target",
                    "if(ended, hops, NULL) AS hops",
                ]
                return checkpoints.keep(paths).selectExpr("node", *result_exprs)
            previous_unresolved_count = unresolved_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (`node`, `component`) labels for an undirected graph of (`source`, `target`) edges.

    A component is identified by one of its nodes. Each iteration contracts the graph by merging nodes into a
    nearby leader; the final labels are then propagated back to the original nodes. Nodes with only self-loops
    are excluded.
    """
    with CheckpointScope(edges.sparkSession) as checkpoints:
        edges = checkpoints.store(_normalize_edges(edges))
        leader_mappings: list[DataFrame] = []
        while not leader_mappings or not edges.isEmpty():
            min_neighbours = checkpoints.store(
                _find_min_rank_neighbours(edges, seed=len(leader_mappings))
            )
            leader_mappings.append(
                checkpoints.supersede(
                    min_neighbours,
                    _elect_leaders(min_neighbours, seed=len(leader_mappings)),
                )
            )
            hot_keys, relabelled = HotKeys(edges, ["source"], ["target"]), edges
            for endpoint in ("source", "target"):
                relabelled = join_lookup(
                    relabelled,
                    leader_mappings[-1].withColumnRenamed("node", endpoint),
                    [endpoint],
                    hot_keys=hot_keys,
                )
                relabelled = relabelled.drop(endpoint).withColumnRenamed(
                    "component", endpoint
                )
            edges = checkpoints.supersede(edges, _normalize_edges(relabelled))

        labels = leader_mappings.pop()
        for leaders in reversed(leader_mappings):
            leader_labels = labels.selectExpr(
                "node AS component", "component AS merged_into"
            )
            joined = join_lookup(leaders, leader_labels, ["component"], "left")
            propagated_labels = joined.selectExpr(
                "node", "coalesce(merged_into, component) AS component"
            )
            labels = checkpoints.supersede(labels, propagated_labels)
        return checkpoints.keep(labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return ordered.filter("source < target").distinct()


def _hash_rank(node_column: str, seed: int) -> Column:
    """Rank nodes by a hash, reseeded each iteration so that chains roughly halve regardless of their node ids."""
    return struct(
        xxhash64(lit(seed), node_column).alias("rank"), col(node_column).alias("node")
    )


def _find_min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    directed_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, neighbour)"
    )
    return directed_edges.groupBy("node").agg(
        F.min(_hash_rank("neighbour", seed))["node"].alias("best")
    )


def _elect_leaders(min_neighbours: DataFrame, seed: int) -> DataFrame:
    """Choose each node's leader: follow minimum-rank neighbours for two hops and take the lower-ranked of the two.

    The second hop collapses a star graph, such as one transfer of many parcels, in a single iteration.
    """
    two_hops = join_lookup(
        min_neighbours,
        min_neighbours.selectExpr("node AS best", "best AS next_best"),
        ["best"],
    )
    leader = least(_hash_rank("best", seed), _hash_rank("next_best", seed))["node"]
    return two_hops.select("node", leader.alias("component"))
