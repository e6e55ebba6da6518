"""Near-duplicate document clustering using a multi-index Hamming join on MinHash signatures.

Documents with identical shingle sets are deduplicated first. The remaining signatures are bucketed by
`MinHashScheme.keys`, and pairs within the maximum Hamming distance become candidates, which are verified against the
full shingle sets. Heavily overlapping buckets are merged beforehand to avoid repeating the same comparisons.

Only pairs that would merge two clusters matter, so a bucket's pairs are never fully enumerated. The search runs in
three passes, each over the buckets that still span multiple clusters:

1. Compare each bucket's most central member with all other members.
2. Compare each member outside the bucket's largest cluster with its nearest candidate.
3. Compare each member still outside it with every cluster in which it has a candidate.

After the first pass, counting each document's shingles that occur in other clusters prunes most near misses without
false negatives. A group of near duplicates thus costs about one comparison per member, and no candidate edge is
missed.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from deedmart.llm.columns import text_or_empty
from deedmart.llm.components import smallest_reachable
from deedmart.llm.documents import broadcast_if_small, deduplicate_by_id
from deedmart.llm.memory import releasing_memory
from deedmart.llm.minhash import PROBE_SHIFT, MinHashScheme
from deedmart.llm.words import lengths_to_offsets, rebatch_by_size
from deedmart.operators.joins import join_lookup
from deedmart.storage.scratch import CheckpointScope

# Buckets are compared in tiles of about TILE_SIDE x TILE_SIDE members, about PAIRS_PER_BATCH pairs at a time.
TILE_SIDE = 4096
PAIRS_PER_BATCH = 1 << 16
# Clusters are split into chunks of about this many members, and a query's shingle set is replicated to each chunk.
MEMBERS_PER_CHUNK = 64

_Values = Column | np.ndarray


def cluster_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Cluster near duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest id in the document's connected component. Full texts are compared, with A to Z
    lowercased. Texts that are null or have no words match nothing. Rows are deduplicated with `deduplicate_by_id`,
    rows with a null id are dropped, and other columns are ignored. Empty input yields an empty result.
    """
    valid_docs = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    texts = deduplicate_by_id(valid_docs).select("doc_id", text_or_empty())
    with CheckpointScope(docs.sparkSession) as scope:
        sketches = scope.store(_compute_sketches(texts, scheme))
        sketches = scope.supersede(sketches, _with_canonical_ids(sketches, scope))
        signatures = sketches.filter("doc_id = original AND n_shingles > 0").drop(
            "original"
        )
        clusters = _find_clusters(signatures, texts, scheme, scope)
        labelled = sketches.join(
            clusters.withColumnRenamed("doc_id", "original"), "original", "left"
        ).selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, original) AS component_id"
        )
        return scope.keep(
            scope.store(labelled.selectExpr("*", "doc_id = component_id AS kept"))
        )


def drop_near_duplicates(
    docs: DataFrame, scheme: MinHashScheme = MinHashScheme()
) -> DataFrame:
    """Keep the row with the smallest id in each cluster, plus rows with a null id. All columns are preserved."""
    docs = deduplicate_by_id(docs)
    duplicate_ids = (
        cluster_near_duplicates(docs, scheme).filter("NOT kept").select("doc_id")
    )
    return docs.join(broadcast_if_small(duplicate_ids), "doc_id", "left_anti")


def _compute_sketches(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    @releasing_memory
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            sets = scheme.shingle_sets(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "signature": [
                        signature.tobytes() for signature in scheme.signatures(sets)
                    ],
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, digest binary, signature binary",
    )


def _with_canonical_ids(sketches: DataFrame, scope: CheckpointScope) -> DataFrame:
    """Replace `digest` with `original`, the smallest id among documents with the same non-empty shingle set."""
    by_digest = sketches.filter("n_shingles > 0").groupBy("digest")
    groups = by_digest.agg(F.min("doc_id").alias("original"), count("*").alias("n"))
    duplicate_groups = scope.store(groups.filter("n > 1").drop("n"))
    joined = join_lookup(sketches, duplicate_groups, ["digest"], "left")
    return joined.withColumn("original", coalesce("original", "doc_id")).drop("digest")


def _find_shared_keys(signatures: DataFrame, scheme: MinHashScheme) -> DataFrame:
    """Return (`key`, `count`) for keys shared by multiple documents.

    Most keys occur once, so map-side aggregation would fill the heap with all of a task's keys. Counts are
    pre-aggregated per batch instead, which is enough to prevent partition skew from hot keys.
    """

    @releasing_memory
    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, column="signature"):
            keys, counts = np.unique(
                scheme.keys(scheme.as_matrix(batch["signature"])), return_counts=True
            )
            yield pa.record_batch({"key": keys, "count": counts})

    partial_counts = signatures.select("signature").mapInArrow(
        count_keys, "key bigint, count bigint"
    )
    return (
        partial_counts.repartition("key")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
    )


def _bucket_members(
    signatures: DataFrame, scheme: MinHashScheme, scope: CheckpointScope
) -> DataFrame:
    """Return (`key`, `doc_id`) for keys shared by multiple documents, with the bucket's `centre` and `size`.

    Buckets with identical members are deduplicated, keeping the smallest key. The centre is the member whose buckets
    have the largest total size, which is usually the text that the others were copied from.
    """

    @releasing_memory
    def explode_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, column="signature"):
            keys = scheme.keys(scheme.as_matrix(batch["signature"]))
            yield pa.record_batch(
                {
                    "key": keys.ravel(),
                    "doc_id": batch["doc_id"].to_numpy().repeat(keys.shape[1]),
                }
            )

    keys = signatures.mapInArrow(explode_keys, "key bigint, doc_id bigint")
    shared_keys = scope.store(_find_shared_keys(signatures, scheme))
    centrality = F.sum("count").over(Window.partitionBy("doc_id")).alias("centrality")
    members = scope.store(
        keys.join(broadcast_if_small(shared_keys), "key").select(
            "key", "doc_id", centrality
        )
    )
    buckets = members.groupBy("key").agg(
        expr("bit_xor(xxhash64(doc_id)) AS digest"),
        F.max(struct("centrality", "doc_id"))["doc_id"].alias("centre"),
        count("*").alias("size"),
    )
    distinct_buckets = (
        buckets.groupBy("digest", "centre", "size")
        .agg(F.min("key").alias("key"))
        .drop("digest")
    )
    return scope.supersede(
        members,
        join_lookup(members.drop("centrality"), scope.store(distinct_buckets), ["key"]),
    )


def _merge_buckets(members: DataFrame, scope: CheckpointScope) -> DataFrame:
    """Merge buckets with the same centre when doing so reduces the total number of pairs.

    Documents that shared a bucket still do. The merged bucket takes the smallest key, so it never skips a pair in
    favour of an earlier probe whose bucket was merged into it.
    """
    centre_stats = members.groupBy("centre").agg(
        F.min("key").alias("merged_key"),
        count_distinct("doc_id").alias("merged_size"),
        expr("sum(double(size)) AS pairs"),
    )
    merges = scope.store(
        centre_stats.filter("pow(merged_size, 2) < pairs").drop("pairs")
    )
    reassigned = join_lookup(members, merges, ["centre"], "left").selectExpr(
        "coalesce(merged_key, key) AS key",
        "doc_id",
        "centre",
        "coalesce(merged_size, size) AS size",
    )
    return scope.supersede(members, reassigned.distinct())


def _filter_by_doc_ids(rows: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the rows whose `doc_id` appears in the checkpointed DataFrame `doc_ids`."""
    return rows.join(
        broadcast_if_small(doc_ids.select("doc_id").distinct()), "doc_id", "left_semi"
    )


def _shingle_sets(texts: DataFrame, scheme: MinHashScheme) -> DataFrame:
    @releasing_memory
    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches):
            sets = [
                shingles.view(np.int64)
                for shingles in scheme.shingle_sets(batch["text"])
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shingles": pa.array(sets, pa.list_(pa.int64())),
                }
            )

    return texts.mapInArrow(compute_shingles, "doc_id bigint, shingles array<bigint>")


def _find_clusters(
    signatures: DataFrame,
    texts: DataFrame,
    scheme: MinHashScheme,
    scope: CheckpointScope,
) -> DataFrame:
    """Return (`doc_id`, `component_id`) for documents with at least one near duplicate."""
    members = _merge_buckets(_bucket_members(signatures, scheme, scope), scope)
    sets = scope.store(_shingle_sets(_filter_by_doc_ids(texts, members), scheme))
    signatures = scope.store(_filter_by_doc_ids(signatures, members))
    roles = _assign_initial_roles(members)
    pairs = _generate_candidate_pairs(
        roles,
        signatures.withColumn("shareable", col("n_shingles")),
        scheme,
        nearest_only=False,
    )
    clusters = smallest_reachable(scope.store(_confirmed(pairs, sets, scheme)), scope)

    remaining = _find_unresolved_members(roles.filter("NOT asks"), clusters, scope)
    sketches = signatures.join(_count_shared_shingles(remaining, sets, scope), "doc_id")
    sketches = scope.store(
        sketches.filter(f"100 * shareable >= {scheme.percent} * n_shingles")
    )
    sets = scope.supersede(sets, _filter_by_doc_ids(sets, sketches))
    remaining = scope.supersede(
        remaining, _filter_by_doc_ids(remaining.select("key", "doc_id"), sketches)
    )
    for nearest_only in (True, False):
        remaining = _find_unresolved_members(remaining, clusters, scope)
        pairs = scope.store(
            _generate_candidate_pairs(remaining, sketches, scheme, nearest_only)
        )
        if pairs.isEmpty():
            break
        edges = (
            _confirmed(pairs, sets, scheme)
            if nearest_only
            else _links_into_classes(pairs, remaining, sets, scheme)
        )
        clusters = smallest_reachable(scope.store(edges).union(clusters), scope)
    return clusters


def _assign_initial_roles(members: DataFrame) -> DataFrame:
    """Put each member in a singleton cluster and flag each bucket's centre as its query document (`asks`)."""
    return members.selectExpr(
        "key",
        "doc_id",
        "doc_id AS component_id",
        "size",
        "1L AS askers",
        "doc_id = centre AS asks",
    )


def _find_unresolved_members(
    members: DataFrame, clusters: DataFrame, scope: CheckpointScope
) -> DataFrame:
    """Return the members of buckets that span multiple clusters.

    Members outside their bucket's largest cluster are flagged as query documents (`asks`).
    """
    labelled = members.select("key", "doc_id").join(
        broadcast_if_small(clusters), "doc_id", "left"
    )
    labelled = scope.store(
        labelled.withColumn("component_id", coalesce("component_id", "doc_id"))
    )
    buckets = (
        labelled.groupBy("key", "component_id")
        .count()
        .groupBy("key")
        .agg(
            F.max(struct("count", "component_id"))["component_id"].alias("largest"),
            F.sum("count").alias("size"),
            (F.sum("count") - F.max("count")).alias("askers"),
        )
    )
    roles = labelled.join(
        broadcast_if_small(scope.store(buckets.filter("askers > 0"))), "key"
    )
    return scope.supersede(
        labelled,
        roles.withColumn("asks", expr("component_id != largest")).drop("largest"),
    )


def _count_shared_shingles(
    members: DataFrame, sets: DataFrame, scope: CheckpointScope
) -> DataFrame:
    """Count each member's shingles that occur in another cluster, an upper bound on its overlap with any candidate."""
    labels = members.select("doc_id", "component_id").distinct()
    shingles = sets.join(broadcast_if_small(labels), "doc_id").withColumn(
        "shingle", explode("shingles")
    )
    flagged = shingles.groupBy("shingle").agg(
        expr("min(component_id) < max(component_id) AS crosses")
    )
    cross_cluster = scope.store(flagged.filter("crosses").select("shingle"))
    return (
        shingles.join(cross_cluster, "shingle", "left_semi")
        .groupBy("doc_id")
        .agg(count("*").alias("shareable"))
    )


class _Side(NamedTuple):
    """Members of a tile in columnar form, one array per field."""

    doc_id: np.ndarray
    component_id: np.ndarray
    n_shingles: np.ndarray
    shareable: np.ndarray
    signature: np.ndarray

    def at(self, indices: np.ndarray) -> "_Side":
        return _Side(*(field[indices] for field in self))


def _generate_candidate_pairs(
    roles: DataFrame, sketches: DataFrame, scheme: MinHashScheme, nearest_only: bool
) -> DataFrame:
    """Pair each query document (`left`) with its candidate matches (`right`).

    `right` is the nearest candidate document if `nearest_only`, and otherwise each cluster containing a candidate.
    """

    def num_chunks(count_col: str) -> Column:
        return ceil(col(count_col) / TILE_SIDE)

    def assign_chunk(count_col: str) -> Column:
        return pmod(xxhash64("doc_id"), num_chunks(count_col))

    def explode_chunks(count_col: str) -> Column:
        return explode(sequence(lit(0), num_chunks(count_col) - 1))

    @releasing_memory
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = scheme.probes()
        for batch in batches:
            *fields, signatures = batch["members"].flatten().flatten()
            is_query, *fields = (
                column.to_numpy(zero_copy_only=False) for column in fields
            )
            members = _Side(*fields, scheme.as_matrix(signatures))
            pairs = [np.empty((2, 0), np.int64)]
            bounds = pairwise(lengths_to_offsets(batch["members"].value_lengths()))
            for key, (start, stop) in zip(
                batch["key"].to_pylist(), bounds, strict=True
            ):
                query_idx, target_idx = (
                    start + np.flatnonzero(is_query[start:stop] == flag)
                    for flag in (True, False)
                )
                targets = members.at(target_idx)
                prior_probes = probes[: key >> PROBE_SHIFT]
                for query_batch in np.array_split(
                    query_idx, len(query_idx) * len(target_idx) // PAIRS_PER_BATCH + 1
                ):
                    pairs.append(
                        _find_close_pairs(
                            members.at(query_batch),
                            targets,
                            prior_probes,
                            scheme,
                            nearest_only,
                        )
                    )
            yield pa.record_batch(list(np.hstack(pairs)), ["left", "right"])

    enriched = roles.join(sketches, "doc_id")
    query_side = enriched.filter("asks").select(
        "key",
        assign_chunk("askers").alias("row"),
        explode_chunks("size").alias("column"),
        "asks",
        *_Side._fields,
    )
    target_side = enriched.select(
        "key",
        explode_chunks("askers"),
        assign_chunk("size"),
        lit(False),
        *_Side._fields,
    )
    tiles = query_side.union(target_side).groupBy("key", "row", "column")
    tile_members = tiles.agg(
        collect_list(struct("asks", *_Side._fields)).alias("members")
    )
    return tile_members.mapInArrow(
        compare_tiles, "left bigint, right bigint"
    ).distinct()


def _find_close_pairs(
    queries: _Side,
    targets: _Side,
    prior_probes: np.ndarray,
    scheme: MinHashScheme,
    nearest_only: bool,
) -> np.ndarray:
    """Return candidate query-target pairs as two rows of ids, skipping pairs that match on any of `prior_probes`."""
    max_overlap = np.minimum.outer(queries.shareable, targets.shareable)
    can_match = _meets_jaccard_threshold(
        max_overlap, np.add.outer(queries.n_shingles, targets.n_shingles), scheme
    )
    rows, columns = np.nonzero(
        can_match & np.not_equal.outer(queries.component_id, targets.component_id)
    )
    is_equal = queries.signature[rows] == targets.signature[columns]
    distances = scheme.length - np.count_nonzero(is_equal, axis=1)
    candidates = np.flatnonzero(distances <= scheme.max_distance)
    for probes in np.split(prior_probes, [4, 16]):
        candidates = candidates[
            ~is_equal[candidates][:, probes].all(axis=2).any(axis=1)
        ]
    if not nearest_only:
        return np.unique(
            [
                queries.doc_id[rows[candidates]],
                targets.component_id[columns[candidates]],
            ],
            axis=1,
        )
    candidates = candidates[np.argsort(distances[candidates], kind="stable")]
    nearest = candidates[np.unique(rows[candidates], return_index=True)[1]]
    return np.sort(
        [queries.doc_id[rows[nearest]], targets.doc_id[columns[nearest]]], axis=0
    )


def _meets_jaccard_threshold(
    shared: _Values, total_size: _Values, scheme: MinHashScheme
) -> _Values:
    """Check 100 * shared >= percent * (total_size - shared), rearranged so that `shared` is evaluated once."""
    return (100 + scheme.percent) * shared >= scheme.percent * total_size


def _is_near_duplicate(scheme: MinHashScheme) -> Column:
    """Check whether the full shingle sets in columns `one` and `other` meet the Jaccard threshold."""
    shared = expr("bigint(size(array_intersect(one, other)))")
    total_size = expr("bigint(size(one)) + size(other)")
    return _meets_jaccard_threshold(shared, total_size, scheme)


def _confirmed(pairs: DataFrame, sets: DataFrame, scheme: MinHashScheme) -> DataFrame:
    joined = pairs.join(sets.toDF("left", "one"), "left").join(
        sets.toDF("right", "other"), "right"
    )
    return joined.filter(_is_near_duplicate(scheme)).select("left", "right")


def _links_into_classes(
    pairs: DataFrame, members: DataFrame, sets: DataFrame, scheme: MinHashScheme
) -> DataFrame:
    """Keep the (document, cluster) pairs where the document is a near duplicate of any of the cluster's `members`."""
    labels = members.selectExpr("doc_id", "component_id AS right").distinct()
    chunk_counts = labels.groupBy("right").agg(
        ceil(count("*") / MEMBERS_PER_CHUNK).alias("strips")
    )
    queries = pairs.join(chunk_counts, "right").join(sets.toDF("left", "one"), "left")
    targets = labels.join(chunk_counts, "right").join(
        sets.toDF("doc_id", "other"), "doc_id"
    )
    joined = queries.selectExpr(
        "left", "one", "right", "explode(sequence(0, strips - 1)) AS strip"
    ).join(
        targets.selectExpr("other", "right", "pmod(xxhash64(doc_id), strips) AS strip"),
        ["right", "strip"],
    )
    return joined.filter(_is_near_duplicate(scheme)).select("left", "right").distinct()
