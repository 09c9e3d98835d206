import numpy as np
import pyarrow.parquet as pq
import pytest

from darlake.llm import jobs
from darlake.llm.kmeans_tree import KMeansTree
from darlake.llm.neighbours import SearchConfig, find_nearest_neighbours
from darlake.session import create_local_dataframe

SCHEMA = {
    "vec_id": "bigint",
    "embedding": "array<float>",
    "leaf": "string",
    "score": "string",
}


def vectors(spark, rows):
    return create_local_dataframe(
        spark, [dict(zip(SCHEMA, row)) for row in rows], SCHEMA
    )


def recall(results, embeddings, query_ids, k):
    """Return recall@k, after checking the row count, ordering and scores of each query's results."""
    hits = 0
    for query_id in query_ids:
        rows = sorted(row for row in results if row.query_id == query_id)
        scores = (embeddings * embeddings[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in rows} & set(np.argsort(-scores, kind="stable")[:k])
        )
    assert len(results) == k * len(query_ids)
    return hits / len(results)


def test_tree_traversal_visits_query_cluster_first():
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 32))
    points = np.repeat(
        centroids / np.linalg.norm(centroids, axis=1)[:, None], 100, axis=0
    )
    points += rng.normal(scale=0.02, size=points.shape)
    tree = KMeansTree(points, branching=8, leaf_points=20, seed=0)
    leaf_order = list(tree.best_bins(points[0]))
    assert sorted(leaf_order) == list(range(tree.leaves))
    assert set(tree.assign(points[:100])) <= set(leaf_order[: tree.leaves // 5])


def test_recall_with_varying_norms_skewed_data_and_sampled_training_set(
    spark, as_on_a_cluster
):
    rng = np.random.default_rng(1)
    embeddings = (
        (rng.normal(size=(3000, 12)) * rng.uniform(0.2, 3, (3000, 1)))
        .astype(np.float32)
        .astype(float)
    )
    embeddings[::3] = embeddings[0]
    vectors_df = vectors(spark, enumerate(embeddings.tolist()))
    config = SearchConfig(
        training_rows=1000, calibration_queries=60, leaf_rows=24, shelf_rows=400
    )
    results = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0"), 10, config
    ).collect()
    assert recall(results, embeddings, range(0, 3000, 20), 10) >= 0.9


def test_duplicate_vectors_match_lowest_id_duplicates_excluding_self(
    spark, as_on_a_cluster
):
    vectors_df = vectors(
        spark,
        [(vec_id, [1.0, 0.0] if vec_id % 3 else [0.0, 1.0]) for vec_id in range(900)],
    )
    results = find_nearest_neighbours(vectors_df, vectors_df, 4).collect()
    expected = []
    for query_id in range(900):
        duplicate_ids = [
            vec_id
            for vec_id in range(900)
            if vec_id != query_id and bool(vec_id % 3) == bool(query_id % 3)
        ]
        expected += [
            (query_id, rank, vec_id, 1.0)
            for rank, vec_id in enumerate(duplicate_ids[:4], 1)
        ]
    assert sorted(results) == expected


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    rows = [
        (0, [1.0, 2.0]),
        (0, [1.0, 2.0]),
        (3, [2.0, 0.0]),
        (2, [0.0, 1.0]),
        (2, [5.0, 5.0]),
        (4, [-1.0]),
    ]
    vectors_df = vectors(
        spark, [*rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 20)]
    )
    results = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id = 0 or vec_id >= 20"), 20
    ).collect()
    assert sorted(results) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, -1.0)]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, rows):
    assert not find_nearest_neighbours(
        vectors(spark, rows), vectors(spark, rows), 5
    ).collect()


def test_job_meets_recall_target(spark, data_dir):
    embeddings = np.array(
        pq.read_table(f"{data_dir}/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        recall(
            jobs.embedding_neighbours(spark, data_dir).collect(),
            embeddings,
            range(0, len(embeddings), 20),
            20,
        )
        >= 0.9
    )
