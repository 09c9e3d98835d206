"""Distributed union-find: merge components within partitions, then compress paths across them with joins."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from darlake.llm.batches import rebatch_by_key
from darlake.llm.corpus import materialize_and_release_shuffles
from darlake.operators.joins import lookup_join


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, where the root is the smallest node in its component.

    ``edges`` holds (node, parent) with ``parent < node``, and should come from ``build_spanning_edges`` so
    that each node has at most one parent per batch. Each iteration at least halves the depth of every tree
    and is materialized, so losing an executor only requires recomputing part of one iteration.
    """
    while True:
        forest = materialize_and_release_shuffles(
            edges.groupBy("node").agg(F.collect_set("parent").alias("parents"))
        )
        forest_edges = forest.select("node", F.explode("parents").alias("parent"))
        grandparents = forest.select(
            F.col("node").alias("parent"), F.array_min("parents").alias("grandparent")
        )
        internal_nodes = (
            forest_edges.select("parent")
            .distinct()
            .join(grandparents, "parent", "left_semi")
        )
        if forest.filter(F.size("parents") > 1).isEmpty() and internal_nodes.isEmpty():
            return forest_edges.withColumnRenamed("parent", "root")
        compressed = lookup_join(forest_edges, grandparents, ["parent"], "left").select(
            F.xxhash64("node").alias("home"),
            "node",
            F.coalesce("grandparent", "parent").alias("parent"),
        )
        edges = (
            compressed.repartition("home")
            .sortWithinPartitions("home")
            .mapInArrow(_merge_local_components, edges.schema)
        )


def build_spanning_edges(
    nodes: pa.Array, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Reduce the edges ``nodes[left[i]] - nodes[right[i]]`` to one from each non-root node to its root.

    The root is the smallest node in the component.
    """
    unique_nodes = nodes.unique().sort()
    node_indices = pc.index_in(nodes, unique_nodes).to_numpy()
    left = node_indices[left]
    right = node_indices[right]
    parents = np.arange(len(unique_nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        unmerged = parents[left] != parents[right]
        left = parents[left[unmerged]]
        right = parents[right[unmerged]]
    children = np.flatnonzero(parents != np.arange(len(unique_nodes)))
    return pa.record_batch(
        {
            "node": unique_nodes.take(children),
            "parent": unique_nodes.take(parents[children]),
        }
    )


def _merge_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "home"):
        rows = np.arange(len(batch))
        yield build_spanning_edges(
            pa.concat_arrays([batch["node"], batch["parent"]]), rows, rows + len(batch)
        )
