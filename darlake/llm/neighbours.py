"""Approximate nearest neighbour search by inner product, calibrated to a target recall.

Each vector is assigned to a leaf of a k-means tree. The leaves are concatenated and split into equal-sized
*shards*, which also splits skewed leaves. A query traverses the tree and is routed once to each shard that
holds leaves it probes. Ties between duplicate vectors are broken once rather than per query.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darlake.llm.arrays import (
    lengths_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
    find_run_offsets,
)
from darlake.llm.batches import to_list_array, stream_groups
from darlake.llm.corpus import materialize_and_release_shuffles
from darlake.llm.kmeans_tree import KMeansTree
from darlake.operators.ordering import keep_first, with_report_rank, sample_rows
from darlake.session import create_local_dataframe

RESULT_SCHEMA = {
    "query_id": "bigint",
    "rank": "int",
    "vec_id": "bigint",
    "score": "double",
}

_CANDIDATE_SCHEMA = "query_id bigint, vec_id bigint, leaf int, score double"
_QUERIES_PER_BLOCK = 256
_PROBES_PER_TASK = 100_000
_PROBE_GROWTH_FACTOR = 1.1


@dataclass(frozen=True)
class SearchConfig:
    """Index parameters and target recall.

    The tree is fitted on at most ``training_rows`` vectors, and recall is measured on at most
    ``calibration_queries`` queries. The only other data collected or broadcast is one count per leaf.
    """

    recall: float = 0.95
    training_rows: int = 32_768
    calibration_queries: int = 400
    branching: int = 16
    leaf_rows: int = 64
    shelf_rows: int = 8192
    seed: int = 0


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, rules: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours as query_id, rank (one-based), vec_id and score.

    Both inputs have (vec_id, embedding). The score is the exact inner product in double precision, ties
    are broken by the smaller vec_id, and a query never matches its own id. With fewer than ``k``
    candidates, all are returned.

    Rows with a null id, or whose vector is null, zero or has a null or non-finite component, are
    dropped. Duplicate ids resolve to their smallest vector, and shorter vectors are zero-padded.
    An empty input returns no rows, and other columns are ignored.
    """
    vectors = materialize_and_release_shuffles(_clean_vectors(vectors))
    queries = materialize_and_release_shuffles(_clean_vectors(queries))
    n_vectors, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    n_queries = queries.count()
    if not n_vectors or not n_queries:
        return create_local_dataframe(vectors.sparkSession, [], RESULT_SCHEMA)

    _, training_vectors = _sample_vectors(
        vectors, rules.training_rows, width, rules.seed
    )
    tree = KMeansTree(
        training_vectors,
        rules.branching,
        max(4, rules.leaf_rows * len(training_vectors) // n_vectors),
        rules.seed,
    )
    assign_leaf = F.arrow_udf(
        lambda embeddings: pa.array(tree.assign(_to_matrix(embeddings, width))), "int"
    )
    index = materialize_and_release_shuffles(
        vectors.withColumn("leaf", assign_leaf("embedding"))
    )
    pruned_index = materialize_and_release_shuffles(_prune_duplicate_vectors(index, k))
    leaf_counts = dict(pruned_index.groupBy("leaf").count().collect())
    router = _Router(
        tree,
        np.array([leaf_counts.get(leaf, 0) for leaf in range(tree.leaves)]),
        k,
        width,
        rules.shelf_rows,
    )

    sample_ids, sample_queries = _sample_vectors(
        queries, rules.calibration_queries, width, rules.seed + 1
    )
    ground_truth = _select_top_k(
        index.mapInArrow(
            partial(_brute_force_search, sample_ids, sample_queries, k),
            _CANDIDATE_SCHEMA,
        ),
        k,
    ).select("query_id", "leaf")
    true_leaves = dict(
        ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
    )
    router.calibrate(
        sample_queries,
        [true_leaves.get(query_id, []) for query_id in sample_ids],
        rules.recall,
        n_queries,
    )

    vector_schema = f"task bigint, vec_id bigint, embedding {index.schema['embedding'].dataType.simpleString()}"
    sharded_vectors = pruned_index.mapInArrow(
        router.shelve, f"{vector_schema}, leaf int"
    )
    query_schema = f"task bigint, vec_id bigint, embedding {queries.schema['embedding'].dataType.simpleString()}"
    probes = queries.mapInArrow(router.probe, f"{query_schema}, leaves array<int>")
    tasks = sharded_vectors.unionByName(probes, allowMissingColumns=True).repartition(
        "task"
    )
    sorted_tasks = tasks.sortWithinPartitions("task", F.asc_nulls_last("leaf"))
    return _select_top_k(
        sorted_tasks.mapInArrow(partial(_search, k, width), _CANDIDATE_SCHEMA), k
    ).select(*RESULT_SCHEMA)


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_vectors.groupBy(F.col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _prune_duplicate_vectors(index: DataFrame, k: int) -> DataFrame:
    """Keep the first k + 1 copies of each vector, which does not change any query's top k.

    Duplicates have equal scores and rank by id, so any later copy ranks below at least k of the first k + 1,
    even if one of those is the query. Without pruning, each copy used as a query would be compared with all the others.
    """
    return keep_first(index, ["leaf", "embedding"], ["vec_id"], rows=k + 1)


def _sample_vectors(
    vectors: DataFrame, size: int, width: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    sample = sample_rows(vectors, "vec_id", size, seed).toArrow()
    return sample["vec_id"].to_numpy(), _to_matrix(
        sample["embedding"].combine_chunks(), width
    )


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top k candidates for each query.

    Spark applies this limit on both sides of the shuffle, so a task sends at most k rows per query.
    """
    ranked = with_report_rank(
        candidates, [F.desc("score"), "vec_id"], within=["query_id"]
    )
    return ranked.filter(F.col("rank_no") <= k).withColumnRenamed("rank_no", "rank")


def _to_matrix(embeddings: pa.Array, width: int) -> np.ndarray:
    lengths = embeddings.value_lengths().to_numpy()
    matrix = np.zeros((len(embeddings), max(width, lengths.max())))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    return matrix[:, :width]


class _Router:
    """Routes vectors and queries to tasks. Heavily queried shards are replicated across several tasks."""

    def __init__(
        self,
        tree: KMeansTree,
        leaf_rows: np.ndarray,
        k: int,
        width: int,
        shelf_rows: int,
    ) -> None:
        self._tree = tree
        self._leaf_rows = leaf_rows
        self._k = k
        self._width = width
        self._leaf_starts = lengths_to_offsets(leaf_rows)
        self._lanes = np.ones(-(-leaf_rows.sum() // shelf_rows), np.int64)
        self._shelf_rows = -(-leaf_rows.sum() // len(self._lanes))
        self.visits = 1

    def calibrate(
        self,
        sample_queries: np.ndarray,
        true_leaves: list[list[int]],
        target_recall: float,
        n_queries: int,
    ) -> None:
        """Increase the number of probed leaves until sample recall exceeds the target by two standard errors."""
        leaf_orders = (list(self._tree.best_bins(query)) for query in sample_queries)
        true_leaf_ranks = [
            np.argsort(leaf_order)[leaves]
            for leaf_order, leaves in zip(leaf_orders, true_leaves)
            if leaves
        ]
        while true_leaf_ranks and self.visits < self._tree.leaves:
            recalls = np.array(
                [np.mean(ranks < self.visits) for ranks in true_leaf_ranks]
            )
            if (
                recalls.mean() - 2 * recalls.std() / np.sqrt(len(true_leaf_ranks))
                >= target_recall
            ):
                break
            self.visits = int(np.ceil(self.visits * _PROBE_GROWTH_FACTOR))
        shard_load = np.zeros(len(self._lanes))
        for query in sample_queries:
            shard_load[np.unique(self._wanted(query)[0])] += n_queries / len(
                sample_queries
            )
        self._lanes += (shard_load // _PROBES_PER_TASK).astype(np.int64)

    def shelve(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each indexed vector once per replica of its shard."""
        for batch in batches:
            leaves = batch["leaf"].to_numpy()
            shards = (
                self._leaf_starts[leaves]
                + _hash_vector_ids(batch) % self._leaf_rows[leaves]
            ) // self._shelf_rows
            replica_counts = self._lanes[shards]
            for replica in range(replica_counts.max()):
                yield batch.add_column(
                    0, "task", pa.array(shards << 32 | replica)
                ).filter(replica < replica_counts)

    def probe(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Emit each query once per shard it probes, with the leaves to search in that shard."""
        for block in _iter_query_blocks(batches):
            probe_targets = [
                self._wanted(query)
                for query in _to_matrix(block["embedding"], self._width)
            ]
            shards, leaves = map(np.concatenate, zip(*probe_targets))
            rows = parent_indices(
                [len(query_shards) for query_shards, _ in probe_targets]
            )
            offsets = find_run_offsets(rows, shards)
            rows = rows[offsets[:-1]]
            shards = shards[offsets[:-1]]
            tasks = pa.array(
                shards << 32 | _hash_vector_ids(block)[rows] % self._lanes[shards]
            )
            yield block.take(rows).add_column(0, "task", tasks).append_column(
                "leaves", to_list_array(leaves, offsets)
            )

    def _wanted(self, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted (shard, leaf) pairs to probe, exceeding ``visits`` leaves if there are too few candidates."""
        leaf_order = self._tree.best_bins(query)
        visited = list(islice(leaf_order, self.visits))
        while (
            self._leaf_rows[visited].sum() <= self._k
            and len(visited) < self._tree.leaves
        ):
            visited.append(next(leaf_order))
        leaves = np.sort(np.array(visited, np.int32))
        leaves = leaves[self._leaf_rows[leaves] > 0]
        first_shards = self._leaf_starts[leaves] // self._shelf_rows
        shard_counts = (
            (self._leaf_starts[leaves + 1] - 1) // self._shelf_rows - first_shards + 1
        )
        return concat_ranges(first_shards, shard_counts), np.repeat(
            leaves, shard_counts
        )


def _hash_vector_ids(batch: pa.RecordBatch) -> np.ndarray:
    return (mix64(batch["vec_id"].to_numpy().view(np.uint64)) >> 1).view(np.int64)


def _iter_query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BLOCK):
            yield batch.slice(start, _QUERIES_PER_BLOCK)


class _IndexShard:
    """An in-memory shard of indexed vectors."""

    def __init__(self, rows: pa.RecordBatch, width: int) -> None:
        self._ids = rows["vec_id"].to_numpy()
        self._leaves = rows["leaf"].to_numpy()
        self.vectors = _to_matrix(rows["embedding"], width)
        self._rounding = (
            4 * width * np.finfo(float).eps * np.linalg.norm(self.vectors, axis=1).max()
        )

    def score_leaves(self, queries: np.ndarray, probe_leaves: pa.Array) -> np.ndarray:
        """Score each query against the vectors in its probed leaves. Other vectors score negative infinity."""
        scores = np.full((len(queries), len(self._ids)), -np.inf)
        leaves = probe_leaves.flatten().to_numpy()
        order = np.argsort(leaves, kind="stable")
        leaves = leaves[order]
        query_indices = parent_indices(probe_leaves.value_lengths().to_numpy())[order]
        for start, stop in pairwise(find_run_offsets(leaves).tolist()):
            rows = slice(
                *np.searchsorted(self._leaves, [leaves[start], leaves[start] + 1])
            )
            scores[query_indices[start:stop], rows] = (
                queries[query_indices[start:stop]] @ self.vectors[rows].T
            )
        return scores

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, scores: np.ndarray, k: int
    ) -> pa.RecordBatch:
        """Return the top k matches for each query.

        Rounding in a matrix product depends on a vector's position, so ``scores`` is only used to select
        candidates. These are rescored by summing in component order, so identical vectors tie exactly.
        """
        scores[query_ids[:, None] == self._ids] = -np.inf
        kth_index = max(0, len(self._ids) - k)
        cutoffs = np.partition(scores, kth_index, axis=1)[
            :, kth_index
        ] - self._rounding * np.linalg.norm(queries, axis=1)
        query_indices, rows = np.nonzero(
            scores >= np.maximum(cutoffs, np.finfo(float).min)[:, None]
        )
        exact_scores = np.zeros(len(rows))
        for query_component, component in zip(queries.T, self.vectors.T):
            exact_scores += query_component[query_indices] * component[rows]
        order = np.lexsort((self._ids[rows], -exact_scores, query_indices))
        order = order[concat_ranges(0, np.diff(find_run_offsets(query_indices))) < k]
        query_indices = query_indices[order]
        rows = rows[order]
        exact_scores = exact_scores[order]
        return pa.record_batch(
            {
                "query_id": query_ids[query_indices],
                "vec_id": self._ids[rows],
                "leaf": self._leaves[rows],
                "score": exact_scores,
            }
        )


def _brute_force_search(
    ids: np.ndarray, queries: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the exact nearest neighbours of a small set of queries within each batch of the index."""
    for batch in batches:
        shard = _IndexShard(batch, queries.shape[1])
        for start in range(0, len(ids), _QUERIES_PER_BLOCK):
            block = slice(start, start + _QUERIES_PER_BLOCK)
            yield shard.best(
                ids[block], queries[block], queries[block] @ shard.vectors.T, k
            )


def _search(
    k: int, width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Load each task's shard, then score its queries in blocks. Shard rows must precede query rows."""
    for task_batches in stream_groups(batches, "task"):
        index_batches, shard = [], None
        for batch in task_batches:
            n_indexed = len(batch) - batch["leaf"].null_count
            if n_indexed:
                index_batches.append(batch[:n_indexed])
            for block in _iter_query_blocks(
                [batch[n_indexed:]] if index_batches else []
            ):
                shard = shard or _IndexShard(pa.concat_batches(index_batches), width)
                queries = _to_matrix(block["embedding"], width)
                yield shard.best(
                    block["vec_id"].to_numpy(),
                    queries,
                    shard.score_leaves(queries, block["leaves"]),
                    k,
                )
