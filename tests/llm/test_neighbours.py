import math
from collections import Counter

import numpy as np
import pytest

from txnrisk.llm import neighbours, queries
from txnrisk.llm.neighbours import CollisionSearchConfig, find_nearest_neighbours

from ..helpers import arrow_table, row_multiset, collect_by_key, records
from .corpus import documents, add_extra_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_recall(results, ids, vectors):
    """Return mean recall@5 against brute-force cosine search, asserting that scores and ranks are exact."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    index_by_id = {vec_id: n for n, vec_id in enumerate(ids)}
    hits = []
    for query_id in (vec_id for vec_id in ids if vec_id % 50 == 0):
        cosines = unit_vectors @ unit_vectors[index_by_id[query_id]]
        cosines[index_by_id[query_id]] = -2
        rows = sorted(
            (row for row in results if row["query_id"] == query_id),
            key=lambda row: (-row["score"], row["vec_id"]),
        )
        assert [row["rank"] for row in rows] == [1, 2, 3, 4, 5]
        assert [row["score"] for row in rows] == pytest.approx(
            [cosines[index_by_id[r["vec_id"]]] for r in rows], abs=1e-14
        )
        hits += [index_by_id[row["vec_id"]] in np.argsort(cosines)[-5:] for row in rows]
    return np.mean(hits)


def clustered(count, spread, seed=0):
    rng = np.random.default_rng(seed)
    return rng.normal(size=(40, 64))[np.arange(count) % 40] + rng.normal(
        0, spread, (count, 64)
    )


@pytest.mark.parametrize("spread", [0.2, 100], ids=["clustered", "uniform"])
@pytest.mark.parametrize(
    "search",
    [
        CollisionSearchConfig(),
        CollisionSearchConfig(block_vectors=900, block_queries=30),
    ],
)
def test_recall_against_brute_force(spark, spread, search):
    vectors = clustered(4000, spread)
    vectors_df = documents(spark, list(enumerate(vectors.tolist())), VECTORS_SCHEMA)
    results = records(
        find_nearest_neighbours(
            vectors_df, vectors_df.filter("vec_id % 50 = 0"), search=search
        )
    )
    assert compute_recall(results, range(len(vectors)), vectors) >= 0.95


def test_recall_on_sample_embeddings(spark, data_root):
    vectors = collect_by_key(
        spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet"),
        "vec_id",
        "embedding",
    )
    results = records(queries.embedding_neighbours(spark, f"{data_root}/sf0.1"))
    assert (
        compute_recall(results, list(vectors), np.array(list(vectors.values()))) >= 0.95
    )


def test_candidates_meet_collision_threshold_and_are_emitted_once():
    table = arrow_table(
        VECTORS_SCHEMA,
        (
            {"vec_id": n, "embedding": list(row)}
            for n, row in enumerate(clustered(2000, 0.2))
        ),
    )
    windows = neighbours._ProjectionWindows(
        neighbours._ScaledVectors(table),
        neighbours._ScaledVectors(table[:1]),
        CollisionSearchConfig(),
    )
    (nearby,), (remaining,) = (
        list(windows.widen(np.array([0]), np.array([radius])))
        for radius in (0.45, math.inf)
    )
    assert nearby.tolist() == list(range(0, 2000, 40))
    assert sorted([*nearby, *remaining]) == list(range(2000))


def test_ties_between_duplicate_vectors_are_broken_by_lowest_id(spark):
    vectors_df = documents(
        spark, [(n, [0.3, -1.7, 0.9]) for n in range(300)], VECTORS_SCHEMA
    )
    result_df = find_nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id = 2"),
        search=CollisionSearchConfig(block_vectors=50),
    )
    assert collect_by_key(result_df, "rank", "vec_id") == {1: 0, 2: 1, 3: 3, 4: 4, 5: 5}


def test_handles_edge_case_rows_few_candidates_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (1, [-1e200, 0.0]),
        (2, [3e-200, 4e-200]),
        (3, [0.0, 2.0]),
    ]
    rows += [(3, [5.0, 0.0]), (None, [1.0, 0.0]), *enumerate(invalid_vectors, start=10)]
    vectors_df = add_extra_columns(
        documents(spark, rows, VECTORS_SCHEMA), "score", "rank", "width", "query_id"
    )
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2, 3)")
    )
    expected = [(0, 1, 2, 0.6), (0, 2, 3, 0.0), (0, 3, 1, -1.0)]
    assert row_multiset(
        result_df.selectExpr("query_id", "rank", "vec_id", "round(score, 12)")
    ) == Counter(expected)


def test_handles_empty_vectors_or_queries(spark):
    vectors_df = documents(spark, [(1, [1.0]), (2, [2.0])], VECTORS_SCHEMA)
    empty_df = documents(spark, [], VECTORS_SCHEMA)
    assert (
        find_nearest_neighbours(vectors_df, empty_df).isEmpty()
        and find_nearest_neighbours(empty_df, vectors_df).isEmpty()
    )
