"""Histogram-based gradient boosting for millions of listings, using the same binned blocks as ``binned_forest``.

Listings with identical bins are aggregated into one weighted point. Blocks of points are cached on the executors with
their residuals. Each tree level takes one shuffle-free Spark job, which aggregates all points by node and bin.

Prices use a fixed-point representation, so all sums are exact regardless of partitioning or core count.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from darlake.models.binned_forest import (
    BinnedForest,
    find_best_splits,
    build_binned_blocks,
    decode_block,
    bundle_features,
    create_leaves,
    with_thresholds,
)
from darlake.operators.features import MODEL_FEATURES

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Number of trees between refreshes of the cached residuals. Each pass subtracts newer trees' predictions on the fly.
_TREES_PER_CACHE = 10

# A block's bins, indexed by (feature, point), and each point's listing count and residual sum.
Points = tuple[np.ndarray, np.ndarray, np.ndarray]


class BoostedTrees(BinnedForest):
    """An additive ensemble of shallow regression trees."""

    def vote(self) -> Column:
        """Return a column that sums the trees' predictions for each preprocessed row."""
        trees = self.trees

        def predict(*features: pa.Array) -> pa.Array:
            return pa.array(
                _predict_ensemble(
                    trees,
                    [feature.to_numpy(zero_copy_only=False) for feature in features],
                )
            )

        return F.arrow_udf(predict, "double")(*MODEL_FEATURES)

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of the total squared error reduction across all splits."""
        nodes = np.concatenate(self.trees)
        gains = np.bincount(nodes["feature"], nodes["gain"], len(MODEL_FEATURES))
        return gains / (gains.sum() or 1)


def boost_trees(
    train_df: DataFrame,
    rounds: int,
    depth: int,
    learning_rate: float,
    max_bins: int,
    seed: int,
    partition_cols: Sequence[str],
) -> list[np.ndarray]:
    """Train gradient-boosted trees to predict ``prix``, fitting each on all the materialized, preprocessed rows.

    As in MLlib, the first tree fits the prices with a weight of 1. Each later tree fits the negative gradient of the
    squared error, which is twice the residual, and is scaled by ``learning_rate``.
    """
    num_rows, max_abs_price = train_df.agg(F.count("*"), F.max(F.abs("prix"))).first()
    unit = 2 * math.ulp(num_rows * max_abs_price or 1.0)
    thresholds, blocks_df = build_binned_blocks(
        train_df, max_bins, seed, partition_cols
    )
    sizes = [len(candidates) + 1 for candidates in thresholds]
    parallelism = train_df.sparkSession.sparkContext.defaultParallelism
    prices_rdd = (
        blocks_df.coalesce(parallelism)
        .rdd.map(partial(_aggregate_points, unit))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    trees: list[np.ndarray] = []
    try:
        for start in range(0, rounds, _TREES_PER_CACHE):
            residuals_rdd = prices_rdd.map(
                partial(_subtract_predictions, trees[:start])
            ).persist(StorageLevel.MEMORY_AND_DISK)
            try:
                for tree_id in range(start, min(start + _TREES_PER_CACHE, rounds)):
                    tree = _grow(residuals_rdd, trees[start:], sizes, depth)
                    grad_scale, weight = (2, learning_rate) if tree_id else (1, 1)
                    tree["price"], tree["gain"] = (
                        np.rint(tree["price"] * grad_scale * weight),
                        tree["gain"] * grad_scale**2,
                    )
                    trees.append(tree)
            finally:
                residuals_rdd.unpersist()
    finally:
        prices_rdd.unpersist()
    for tree in trees:
        tree["price"], tree["gain"] = tree["price"] * unit, tree["gain"] * unit**2
    return with_thresholds(trees, thresholds)


def _grow(
    residuals_rdd: RDD, newer: Sequence[np.ndarray], sizes: Sequence[int], depth: int
) -> np.ndarray:
    """Fit a tree to the cached residuals minus the predictions of the ``newer`` trees."""
    tree, first_open = create_leaves(0, [0.0]), 0
    for _ in range(max(depth, 1)):
        if first_open == len(tree):
            break
        histograms = residuals_rdd.mapPartitions(
            partial(_build_residual_histograms, newer, tree, first_open, sizes)
        ).reduce(np.add)
        splits = find_best_splits(sizes, histograms)
        level = tree[first_open:]
        to_split = np.flatnonzero((splits["gain"] > 0) & (depth > 0))
        level["price"] = splits["price"]
        level["feature"][to_split], level["threshold"][to_split] = (
            splits["feature"][to_split],
            splits["bin"][to_split],
        )
        level["left"][to_split], level["gain"][to_split] = (
            len(tree) + 2 * np.arange(len(to_split)),
            splits["gain"][to_split],
        )
        children = create_leaves(
            len(tree), np.stack((splits["below"], splits["above"]), 1)[to_split].ravel()
        )
        tree, first_open = np.concatenate((tree, children)), len(tree)
    return tree


def _aggregate_points(unit: float, block: Row) -> Points:
    listings = decode_block(block.listings)
    bins = listings["bins"]
    starts = np.flatnonzero(np.append(True, (bins[1:] != bins[:-1]).any(1)))
    counts = np.diff(starts, append=len(bins))
    sums = np.add.reduceat(np.rint(listings["price"] / unit), starts)
    return bins[starts].T.copy(), counts.astype(np.min_scalar_type(counts.max())), sums


def _leaves(tree: np.ndarray, features: Sequence[np.ndarray]) -> np.ndarray:
    """Return each row's leaf index. For shallow trees, comparing whole columns is faster than per-row traversal."""
    nodes = tree.tolist()
    index_type = np.min_scalar_type(-len(tree)).type
    leaves_by_node = {}
    for node_id, (feature, threshold, left, *_) in reversed(list(enumerate(nodes))):
        if left == node_id:
            leaves_by_node[node_id] = index_type(node_id)
        else:
            values = features[feature]
            left_leaves = leaves_by_node.pop(left)
            right_leaves = leaves_by_node.pop(left + 1)
            is_above = values > (
                int(threshold) if values.dtype == np.uint8 else threshold
            )
            leaves_by_node[node_id] = left_leaves + is_above.view(np.int8) * (
                right_leaves - left_leaves
            )
    return np.broadcast_to(leaves_by_node[0], len(features[0])).astype(np.intp)


def _predict_ensemble(
    trees: Sequence[np.ndarray], features: Sequence[np.ndarray]
) -> np.ndarray:
    predictions = np.zeros(len(features[0]))
    for tree in trees:
        predictions += tree["price"].take(_leaves(tree, features))
    return predictions


def _subtract_predictions(trees: Sequence[np.ndarray], points: Points) -> Points:
    bins, counts, sums = points
    return bins, counts, sums - counts * _predict_ensemble(trees, bins)


def _build_residual_histograms(
    newer: Sequence[np.ndarray],
    tree: np.ndarray,
    first_open: int,
    sizes: Sequence[int],
    blocks: Iterator[Points],
) -> Iterator[np.ndarray]:
    """Yield a partition's histograms of listing counts and residual sums, indexed by (statistic, open node, bin)."""
    bundles = bundle_features(sizes)
    joint_hists = [
        np.zeros((2, len(tree), *(sizes[feature] for feature in bundle)))
        for bundle in bundles
    ]
    for block in blocks:
        bins, counts, sums = _subtract_predictions(newer, block)
        leaves = _leaves(tree, bins)
        stats = (counts.astype(float), sums)
        for bundle, joint_hist in zip(bundles, joint_hists):
            joint_bins = bins[bundle[0]].astype(np.uint16)
            for feature in bundle[1:]:
                joint_bins *= sizes[feature]
                joint_bins += bins[feature]
            cells = leaves * joint_hist[0, 0].size
            cells += joint_bins
            for hist, stat in zip(joint_hist.reshape(2, -1), stats):
                hist += np.bincount(cells, stat, len(hist))
    histograms = {
        feature: joint_hist[:, first_open:].sum(
            tuple(other for other in range(2, joint_hist.ndim) if other != axis)
        )
        for bundle, joint_hist in zip(bundles, joint_hists)
        for axis, feature in enumerate(bundle, 2)
    }
    yield np.concatenate([histograms[feature] for feature in range(len(sizes))], 2)
