"""Approximate nearest neighbour search by cosine similarity, using query-aware LSH with collision counting.

Unit vectors are projected onto random directions and sorted along each. Every query has a window centred on each of
its projections, and these are widened iteratively (virtual rehashing), so the radius grows without rebuilding the
index. Vectors that collide in enough windows are scored exactly, and the search ends once enough are within the radius.
"""

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from txnrisk.sources.scratch import materialize

_INITIAL_RADIUS = 0.125
_RADIUS_GROWTH_FACTOR = math.sqrt(2)
_MAX_DISTANCE = 2.0
_VERIFIED_SENTINEL = np.iinfo(np.int16).min


@dataclass(frozen=True)
class CollisionSearchConfig:
    """Search settings. More `projections` reduce false positives; `miss_rate` is the false negative rate at the radius.

    Each task processes about `block_vectors` vectors and `block_queries` queries.
    """

    projections: int = 96
    miss_rate: float = 0.03
    block_vectors: int = 8192
    block_queries: int = 2048
    seed: int = 0

    @property
    def min_collisions(self) -> int:
        """Collision threshold. Windows span +/- one radius, the standard deviation of the offset at that distance."""
        collision_prob = 2 * NormalDist().cdf(1) - 1
        collision_dist = NormalDist(
            self.projections * collision_prob,
            math.sqrt(self.projections * collision_prob * (1 - collision_prob)),
        )
        return max(1, math.floor(collision_dist.inv_cdf(self.miss_rate)))


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    search: CollisionSearchConfig = CollisionSearchConfig(),
) -> DataFrame:
    """Return each query's approximate top `k` neighbours as `query_id`, 1-based `rank`, `vec_id` and cosine `score`.

    Both inputs need `vec_id` and `embedding` columns. A query never matches its own id or vectors of another dimension.
    If there are fewer than `k` candidates, all are returned; ties are broken by lowest id. Rows with a null id or a
    null, zero or non-finite vector are dropped. Duplicate ids are resolved by keeping the lexicographically smallest
    vector. Other columns are ignored, and the result is empty if either input is empty.
    """
    vectors_df = materialize(_clean_vectors(vectors), "vectors")
    queries_df = materialize(_clean_vectors(queries), "queries")
    block_counts = {
        "vector_block": vectors_df.count() // search.block_vectors + 1,
        "query_block": queries_df.count() // search.block_queries + 1,
    }
    num_partitions = min(
        2 * math.prod(block_counts.values()),
        64 * vectors.sparkSession.sparkContext.defaultParallelism,
    )

    def group_by_block_pair(rows: DataFrame, hash_col: str, replica_col: str):
        bucketed = rows.withColumns(
            {
                hash_col: pmod(F.hash("vec_id"), lit(block_counts[hash_col])),
                "width": size("embedding"),
            }
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(block_counts[replica_col] - 1)))
        )
        return replicated.repartition(num_partitions, "width", *block_counts).groupBy(
            "width", *block_counts
        )

    def search_block(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_block(vector_block, query_block, k, search)

    cogrouped = group_by_block_pair(vectors_df, "vector_block", "query_block").cogroup(
        group_by_block_pair(queries_df, "query_block", "vector_block")
    )
    candidates = cogrouped.applyInArrow(
        search_block, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def _clean_vectors(rows: DataFrame) -> DataFrame:
    typed_df = rows.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


class _ScaledVectors:
    """Vectors of equal dimension, each scaled by a power of two to avoid overflow and underflow with exact cosines."""

    def __init__(self, rows: pa.Table):
        values = (
            rows["embedding"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(rows.num_rows, -1)
        )
        self.ids = rows["vec_id"].to_numpy()
        self.values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        self.norms = np.sqrt((self.values**2).sum(axis=1))

    def projected(self, directions: np.ndarray) -> np.ndarray:
        return directions @ self.values.T / self.norms


class _ProjectionWindows:
    """Tracks each query's window on every sorted projection and its collision count with each vector."""

    def __init__(
        self,
        vectors: _ScaledVectors,
        queries: _ScaledVectors,
        search: CollisionSearchConfig,
    ):
        directions = np.random.default_rng(search.seed).normal(
            size=(search.projections, vectors.values.shape[1])
        )
        projections = vectors.projected(directions)
        self._members = np.argsort(projections).ravel()
        self._places = np.sort(projections)
        self._centres = queries.projected(directions)
        self._starts = self._positions(self._centres)
        self._ends = self._starts.copy()
        self._collisions = np.zeros((len(queries.ids), len(vectors.ids)), np.int16)
        self._min_collisions = search.min_collisions

    def widen(self, query_indices: np.ndarray, radii: np.ndarray):
        """Widen the windows to `radii` and yield, per query, the vectors that newly reach the collision threshold."""
        starts, ends = (
            self._positions(self._centres[:, query_indices] + sign * radii)
            for sign in (-1, 1)
        )
        for query, start, end in zip(query_indices, starts, ends, strict=True):
            new_ranges = (
                np.column_stack([start, self._starts[query], self._ends[query], end])
                .reshape(-1, 2)
                .tolist()
            )
            self._starts[query], self._ends[query] = start, end
            collisions = self._collisions[query]
            new_members = np.concatenate(
                [self._members[low:high] for low, high in new_ranges]
            )
            collisions += np.bincount(new_members, minlength=len(collisions))
            candidates = np.flatnonzero(collisions >= self._min_collisions)
            collisions[candidates] = _VERIFIED_SENTINEL
            yield candidates

    def _positions(self, values: np.ndarray) -> np.ndarray:
        """Return each value's insertion index in the flattened sorted projections, per query and projection."""
        indices = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(self._places, values, strict=True)]
        )
        return indices + np.arange(len(self._places)) * self._places.shape[1]


def _search_block(
    vector_block: pa.Table, query_block: pa.Table, k: int, search: CollisionSearchConfig
) -> pa.Table:
    if not vector_block.num_rows or not query_block.num_rows:
        return pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    vectors = _ScaledVectors(vector_block)
    queries = _ScaledVectors(query_block)
    windows = _ProjectionWindows(vectors, queries, search)
    ids, scores = (
        [np.empty(0, dtype)] * len(queries.ids) for dtype in (np.int64, np.float64)
    )
    radii = np.zeros(len(queries.ids))
    kth_distances = np.full(len(queries.ids), math.inf)
    while len(active := np.flatnonzero(radii < kth_distances)):
        next_radii = np.minimum(
            np.maximum(radii[active] * _RADIUS_GROWTH_FACTOR, _INITIAL_RADIUS),
            kth_distances[active],
        )
        radii[active] = np.where(next_radii < _MAX_DISTANCE, next_radii, math.inf)
        for query, rows in zip(
            active, windows.widen(active, radii[active]), strict=True
        ):
            if len(rows := rows[vectors.ids[rows] != queries.ids[query]]):
                dot_products = (vectors.values[rows] * queries.values[query]).sum(
                    axis=1
                )
                all_scores = np.append(
                    scores[query],
                    dot_products / (vectors.norms[rows] * queries.norms[query]),
                )
                all_ids = np.append(ids[query], vectors.ids[rows])
                top_k = np.lexsort((all_ids, -all_scores))[:k]
                ids[query], scores[query] = all_ids[top_k], all_scores[top_k]
                if len(top_k) == k:
                    kth_distances[query] = math.sqrt(max(2 - 2 * scores[query][-1], 0))
    query_ids = np.repeat(queries.ids, list(map(len, ids)))
    return pa.table(
        {
            "query_id": query_ids,
            "vec_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )
