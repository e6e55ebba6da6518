"""Approximate nearest neighbour search by inner product, using collision-counting LSH.

Vectors are hash-partitioned into segments of bounded size. A segment's index has one sorted array per random
projection. A search centres a window on the query's projection in every array and expands it incrementally, which
simulates rehashing with wider buckets (virtual rehashing). Vectors that fall in enough windows are scored exactly.
The search stops once the radius covers anything closer than the current top k.
"""

import math
from dataclasses import dataclass
from itertools import cycle
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

INITIAL_RADIUS = 0.3
RADIUS_GROWTH = 1.5
# Maximum pages per sorted array, so that a page number fits in a byte. Windows are page-aligned.
PAGES = 256
# Reading one page entry costs about as much as this many page number comparisons.
ENTRY_COST = 32


@dataclass(frozen=True)
class LshConfig:
    """LSH search settings.

    More `projections` means fewer vectors to score exactly. `miss_chance` is the approximate maximum probability of
    missing a true neighbour. Each task holds about `segment_rows` vectors and `block_queries` queries.
    """

    projections: int = 96
    miss_chance: float = 0.03
    segment_rows: int = 16_384
    block_queries: int = 4096
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The minimum collision count for a candidate, given a window half-width equal to the search radius."""
        prob = 2 * NormalDist().cdf(1) - 1
        collision_dist = NormalDist(
            self.projections * prob, math.sqrt(self.projections * prob * (1 - prob))
        )
        return max(1, round(collision_dist.inv_cdf(self.miss_chance)))


class LshIndex:
    """An index of sorted random projections for one segment.

    Vectors are scaled and augmented with an extra coordinate to lie on the unit sphere, where a larger inner product
    with a query means a smaller Euclidean distance.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, config: LshConfig):
        self._ids = ids
        self._vectors = vectors
        self._threshold = config.threshold
        norms = _norms(vectors)
        self._longest = norms.max()
        augmented = np.column_stack(
            [vectors / self._longest, np.sqrt(1 - (norms / self._longest) ** 2)]
        )
        self._directions = np.random.default_rng(config.seed).normal(
            size=(config.projections, augmented.shape[1])
        )
        projected = self._directions @ augmented.T
        self._rows = np.argsort(projected, axis=1)
        self._page_rows = math.ceil(len(ids) / PAGES)
        self._pages = np.empty(projected.shape, np.uint8)
        np.put_along_axis(
            self._pages,
            self._rows,
            np.arange(len(ids))[None] // self._page_rows,
            axis=1,
        )
        # Page lower bounds are searched as one flat array. Offset each projection so no window overlaps the next.
        self._widest = 2 * np.linalg.norm(self._directions, axis=1).max() + 1
        self._shifts = np.arange(config.projections) * 3 * self._widest
        self._fences = (
            np.take_along_axis(projected, self._rows[:, :: self._page_rows], axis=1)
            + self._shifts[:, None]
        )

    def search(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and inner products of the top `k` vectors found, and the number of vectors scored."""
        norm = _norms(query[None])[0]
        centres = self._directions[:, :-1] @ (query / norm) + self._shifts
        windows = self._pages_of(np.array([centres, centres]))
        collisions = np.zeros(len(self._ids), np.int64)
        is_unscored = self._ids != query_id
        ids = self._ids[:0]
        scores = np.empty(0)
        num_scored = 0
        radius = INITIAL_RADIUS
        while True:
            expanded = self._pages_of(
                np.array([centres - radius, centres + radius])
            ) + [[0], [1]]
            collisions = self._recount(collisions, windows, expanded)
            windows = expanded

            candidates = np.flatnonzero(is_unscored & (collisions >= self._threshold))
            is_unscored[candidates] = False
            num_scored += len(candidates)
            # A matrix product could round identical vectors' scores differently, so they would no longer tie.
            exact_scores = np.einsum("ij,j->i", self._vectors[candidates], query)
            ids, scores = _top_k(
                np.append(ids, self._ids[candidates]),
                np.append(scores, exact_scores),
                k,
            )

            stop_radius = (
                self._widest
                if len(ids) < k
                else math.sqrt(max(0, 2 - 2 * scores[-1] / norm / self._longest))
            )
            if radius >= min(stop_radius, self._widest):
                return ids, scores, num_scored
            radius = min(stop_radius, self._widest, radius * RADIUS_GROWTH)

    def _pages_of(self, values: np.ndarray) -> np.ndarray:
        """Return the page number of each value. `values` must be shifted and have one column per projection."""
        num_arrays, num_pages = self._fences.shape
        return np.maximum(
            np.searchsorted(self._fences.ravel(), values)
            - 1
            - np.arange(num_arrays) * num_pages,
            0,
        )

    def _recount(
        self, collisions: np.ndarray, windows: np.ndarray, expanded: np.ndarray
    ) -> np.ndarray:
        """Return each vector's collision count after `windows` grow to `expanded`.

        Both have a row of start pages and a row of exclusive stop pages. Only newly covered pages are read, unless
        there are so many that a full scan of every vector's page numbers is faster.
        """
        starts = np.append(expanded[0], windows[1]) * self._page_rows
        stops = np.append(windows[0], expanded[1]) * self._page_rows
        if (stops - starts).sum() * ENTRY_COST > self._pages.size:
            first, last = (
                pages.astype(np.uint8)[:, None]
                for pages in (expanded[0], expanded[1] - 1)
            )
            in_window = self._pages - first <= last - first
            return in_window.view(np.uint8).sum(
                axis=0, dtype=np.min_scalar_type(len(in_window))
            )
        new_rows = [
            rows[start:stop]
            for rows, start, stop in zip(cycle(self._rows), starts, stops, strict=False)
        ]
        return collisions + np.bincount(
            np.concatenate(new_rows), minlength=len(collisions)
        )


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, scaling first to avoid overflow or underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, k: int, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return each query's approximate top `k` by inner product as (`query_id`, 1-based `rank`, `vec_id`, `score`).

    Both inputs need `vec_id` and `embedding`; other columns are ignored. Scores are exact, in double precision, and
    ties go to the smaller id. A query is searched against all vectors of the same dimension except those with its
    own id, and returns all of them if there are fewer than `k`. Rows are deduplicated by id, keeping the smallest
    vector. Rows are dropped if their id is null or their vector is null, zero or has a null or non-finite component.
    """
    queries = _clean_embeddings(queries)
    vectors = _clean_embeddings(vectors)
    num_blocks = math.ceil(queries.count() / config.block_queries) or 1
    num_segments = math.ceil(vectors.count() / config.segment_rows) or 1

    def search_segment(query_block: pa.Table, segment: pa.Table) -> pa.Table:
        results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(query_block) and len(segment):
            index = LshIndex(*_ids_and_matrix(segment), config)
            for query_id, query in zip(*_ids_and_matrix(query_block), strict=True):
                ids, scores, _ = index.search(query_id, query, k)
                results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            list(map(np.concatenate, zip(*results, strict=True))),
            ["query_id", "vec_id", "score"],
        )

    tile_cols = ["length", "block", "segment"]
    tiles = _partition_and_replicate(
        queries, "block", num_blocks, "segment", num_segments
    ).groupBy(*tile_cols)
    results = tiles.cogroup(
        _partition_and_replicate(
            vectors, "segment", num_segments, "block", num_blocks
        ).groupBy(*tile_cols)
    ).applyInArrow(search_segment, "query_id bigint, vec_id bigint, score double")
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return results.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_embeddings(rows: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so checking the min and max detects any non-finite component.
    max_abs = "greatest(array_max(embedding), -array_min(embedding))"
    is_valid = f"{max_abs} > 0 AND {max_abs} < double('inf') AND NOT exists(embedding, value -> value IS NULL)"
    valid_rows = rows.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_valid}"
    )
    return valid_rows.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _partition_and_replicate(
    rows: DataFrame, own: str, num_partitions: int, replica_col: str, num_replicas: int
) -> DataFrame:
    """Hash each row's id to a partition number in column `own`, and replicate the row per `replica_col` value."""
    return rows.select(
        "vec_id",
        "embedding",
        size("embedding").alias("length"),
        pmod(xxhash64("vec_id"), num_partitions).cast("int").alias(own),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
    )


def _ids_and_matrix(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = rows["embedding"].combine_chunks().flatten().to_numpy()
    return rows["vec_id"].to_numpy(), components.astype(np.float64).reshape(
        len(rows), -1
    )
