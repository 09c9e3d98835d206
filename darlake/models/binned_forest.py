"""Histogram-based random forests for millions of listings, with all trees trained together in one pass per level.

1. Each feature is binned, and the listings are range-partitioned into blocks of similar listings.
2. For every tree, each block draws its part of the bootstrap sample and builds histograms by node and bin.
   Similar listings reach few nodes, which keeps each block's shuffle output small.
3. The histograms are shuffled by tree and node to find each node's best split. Only the splits are collected.
4. The histograms are staged for the next level, where step 2 covers only the lighter child of each split, the one
   with fewer samples. Its sibling's histogram is derived by subtraction from the parent's.

Blocks, samples and summation order depend only on the data and the seed, not on input partitioning or core count.
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.operators.features import MODEL_FEATURES
from darlake.operators.ordering import sample_rows
from darlake.session import materialize, staging

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BLOCK = 100_000
# Rows sampled per block to estimate block boundaries. As in MLlib, candidate thresholds need max_bins**2 rows.
_SAMPLED_PER_BLOCK = 100
# Maximum number of a tree's nodes that are aggregated together, regardless of its depth.
_NODES_PER_GROUP = 512
# Maximum number of partial histograms that a task emits in one Arrow batch.
_PARTS_PER_BATCH = 16
# Number of trees used to group a block's listings into bounding boxes, which traverse the other trees as a unit.
_GUIDE_TREES = 8
# Low-cardinality features share a joint histogram of at most this many bin combinations.
_JOINT_BINS = 256
# Relative tolerance below which a difference between means is treated as rounding error.
_ROUNDING = 1e-12

_LISTING = np.dtype([("bins", "u1", len(MODEL_FEATURES)), ("price", "f8")])
# A tree is an array of nodes in level order. A row goes to ``left``, or to ``left + 1`` if its value exceeds the
# threshold. A leaf points to itself. ``gain`` is the split's reduction in squared error.
_NODE = np.dtype(
    [
        ("feature", "i4"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("price", "f8"),
        ("gain", "f8"),
    ]
)
_SPLIT = np.dtype(
    [(name, "i8") for name in ("node", "feature", "bin")]
    + [(name, "f8") for name in ("gain", "price", "below", "above")]
    + [("fewer_above", "?")]
)

_BLOCKS = "block int, listings binary"
# A node's histogram and that of its lighter child are both keyed by the node's position within its level.
_TOTALS = (
    "tree int, first_node int, block int, cells binary, weights binary, sums binary"
)
_TOTAL_FIELDS = [field.split()[0] for field in _TOTALS.split(",")]
# A row holds either histograms or an array of ``_SPLIT``.
_LEVEL = f"{_TOTALS}, splits binary"
# Sentinel ``block`` value for a node's own histogram, merged across all blocks.
_ALL_BLOCKS = -1
# The root is aggregated as the lighter child of a virtual parent.
_ROOT = np.zeros(1, np.intp)

# Lookup table from random 16-bit integers to Poisson(1) counts, many times faster than sampling them directly.
_POISSON = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


@dataclass(frozen=True, eq=False)
class BinnedForest:
    """An ensemble of equally weighted regression trees."""

    trees: Sequence[np.ndarray]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BinnedForest":
        """Load a model written by ``save``."""
        table = spark.read.parquet(path).toArrow().sort_by("tree")
        rows = zip(*(table[name].to_numpy() for name in _NODE.names))
        return cls([np.asarray(np.rec.fromarrays(fields, _NODE)) for fields in rows])

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a Parquet table with one row per tree."""
        fields = {
            name: [tree[name].copy() for tree in self.trees] for name in _NODE.names
        }
        trees_df = spark.createDataFrame(
            pa.table({"tree": range(len(self.trees)), **fields})
        )
        trees_df.coalesce(1).write.parquet(path, "overwrite")

    def vote(self) -> Column:
        """Return a column that averages the trees' predictions for each preprocessed row."""
        trees = self.trees

        def predict(*features: pa.Array) -> pa.Array:
            groups = _FeatureGroups(_to_matrix(features))
            group_ids = np.arange(len(groups.values))
            prices = (tree["price"][groups.leaves(tree, group_ids)] for tree in trees)
            return pa.array(sum(prices)[groups.of_row] / len(trees))

        return F.arrow_udf(predict, "double")(*MODEL_FEATURES)

    def importances(self) -> np.ndarray:
        """Return each feature's fraction of a tree's squared error reduction, averaged over the trees with splits."""
        gains = (
            np.bincount(tree["feature"], tree["gain"], len(MODEL_FEATURES))
            for tree in self.trees
        )
        importances = sum(gain / (gain.sum() or 1) for gain in gains)
        return importances / (importances.sum() or 1)


def grow_trees(
    train_df: DataFrame,
    num_trees: int,
    depth: int,
    max_bins: int,
    seed: int,
    partition_cols: Sequence[str],
) -> list[np.ndarray]:
    """Train trees to predict ``prix`` from materialized, preprocessed rows, each on its own bootstrap sample.

    All features are eligible, with up to ``max_bins`` bins (at most 256). Blocks are ranges of ``partition_cols``.
    """
    spark = train_df.sparkSession
    thresholds, blocks_df = build_binned_blocks(
        train_df, max_bins, seed, partition_cols
    )
    sizes = [len(candidates) + 1 for candidates in thresholds]
    trees, first_open = [
        create_leaves(0, [0.0]) for _ in range(num_trees)
    ], dict.fromkeys(range(num_trees), 0)
    parallelism = spark.sparkContext.defaultParallelism
    lighter = {}
    parent_hist_df = None
    with staging(spark) as stage_temp:
        for level in range(max(depth, 1)):
            growing = {
                tree_id: (trees[tree_id], level_start)
                for tree_id, level_start in first_open.items()
            }
            if not growing:
                break
            aggregate_fn = partial(
                _aggregate_block_histograms, growing, sizes, seed, lighter=lighter
            )
            hist_df = blocks_df.coalesce(2 * parallelism).mapInArrow(
                aggregate_fn, _TOTALS
            )
            by_node_df = (
                hist_df.union(parent_hist_df) if level else hist_df
            ).repartition(parallelism, "tree", "first_node")
            split_fn = partial(
                _split_nodes, sizes, first_open, lighter, level + 1 < depth
            )
            level_df = stage_temp(
                by_node_df.sortWithinPartitions(
                    "tree", "first_node", "block"
                ).mapInArrow(split_fn, _LEVEL)
            )
            parent_hist_df, first_open, lighter = (
                level_df.select(*_TOTAL_FIELDS).dropna(),
                {},
                {},
            )
            for tree_id, splits_pdf in (
                level_df.select("tree", "splits")
                .dropna()
                .toArrow()
                .to_pandas()
                .groupby("tree")
            ):
                splits, level_start = np.frombuffer(
                    b"".join(splits_pdf.splits), _SPLIT
                ), len(trees[tree_id])
                trees[tree_id], children = _apply_splits(
                    *growing[tree_id], splits[np.argsort(splits["node"])], depth > 0
                )
                if len(trees[tree_id]) > level_start:
                    first_open[tree_id], lighter[tree_id] = level_start, children
    return with_thresholds(trees, thresholds)


def _apply_splits(
    tree: np.ndarray, first_open: int, splits: np.ndarray, can_split: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Split the open nodes and return the extended tree and each node's lighter child, or -1 if it remains a leaf."""
    accepted = splits[(splits["gain"] > 0) & can_split]
    lighter = np.full(len(tree) - first_open, -1)
    nodes = accepted["node"]
    left_ids = len(tree) + 2 * np.arange(len(accepted))
    tree["price"][splits["node"]] = splits["price"]
    tree["feature"][nodes], tree["threshold"][nodes] = (
        accepted["feature"],
        accepted["bin"],
    )
    tree["left"][nodes], tree["gain"][nodes] = left_ids, accepted["gain"]
    lighter[nodes - first_open] = left_ids + accepted["fewer_above"]
    children = create_leaves(
        len(tree), np.column_stack((accepted["below"], accepted["above"])).ravel()
    )
    return np.concatenate((tree, children)), lighter


def build_binned_blocks(
    train_df: DataFrame, max_bins: int, seed: int, partition_cols: Sequence[str]
) -> tuple[list[np.ndarray], DataFrame]:
    """Return each feature's candidate thresholds and all rows as materialized ``_LISTING`` blocks, one per partition."""
    num_blocks = math.ceil(train_df.count() / _ROWS_PER_BLOCK)
    listings_df = train_df.select(
        "ingest_seq",
        F.xxhash64("ingest_seq").alias("tiebreak"),
        "prix",
        *MODEL_FEATURES,
    )
    sample = sample_rows(
        listings_df,
        "ingest_seq",
        max(max_bins**2, num_blocks * _SAMPLED_PER_BLOCK),
        seed,
    ).toArrow()
    thresholds = [
        _compute_thresholds(values, max_bins)
        for values in _to_matrix([sample[name] for name in MODEL_FEATURES]).T
    ]
    order = [MODEL_FEATURES.index(name) for name in partition_cols]
    _, sort_keys = _bin_rows(sample, thresholds, order)
    boundaries = np.sort(sort_keys)[
        np.arange(1, num_blocks) * len(sort_keys) // num_blocks
    ]
    chunks_df = listings_df.drop("ingest_seq").mapInArrow(
        partial(_bin_and_partition, thresholds, order, boundaries), _BLOCKS
    )
    return thresholds, materialize(
        chunks_df.repartitionById(num_blocks, "block").mapInArrow(
            _assemble_block, _BLOCKS
        )
    )


def decode_block(stored: bytes) -> np.ndarray:
    """Deserialize a block into records of ``bins`` and ``price``. Listings with identical bins are adjacent."""
    return np.frombuffer(stored, _LISTING)


def with_thresholds(
    trees: list[np.ndarray], thresholds: Sequence[np.ndarray]
) -> list[np.ndarray]:
    """Convert the trees' thresholds in place from the bin indices used during training to feature values."""
    for tree in trees:
        for feature, candidates in enumerate(thresholds):
            uses_feature = (tree["feature"] == feature) & (tree["gain"] > 0)
            tree["threshold"][uses_feature] = candidates[
                tree["threshold"][uses_feature].astype(int)
            ]
    return trees


def _compute_thresholds(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return all midpoints between distinct values or, if too many, ``max_bins - 1`` at approximate quantiles."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < max_bins:
        return midpoints
    bin_ids = np.arange(max_bins - 1)
    nearest = np.searchsorted(
        np.cumsum(counts)[:-1] + counts[1:] / 2, (bin_ids + 1) * len(values) / max_bins
    )
    # When a frequent value spans several quantiles, shift the duplicate thresholds to the following values.
    return midpoints[
        np.minimum(np.maximum.accumulate(nearest - bin_ids), len(distinct) - max_bins)
        + bin_ids
    ]


def _to_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.stack(
        [column.to_numpy(zero_copy_only=False) for column in columns],
        axis=1,
        dtype=float,
    )


def _bin_rows(
    rows: pa.RecordBatch | pa.Table,
    thresholds: Sequence[np.ndarray],
    order: Sequence[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows as ``_LISTING`` records, and sort keys that cluster similar rows, with a hash to break ties."""
    listings = np.empty(len(rows), _LISTING)
    listings["price"] = rows["prix"].to_numpy()
    for feature, (name, candidates) in enumerate(zip(MODEL_FEATURES, thresholds)):
        listings["bins"][:, feature] = np.searchsorted(
            candidates, rows[name].to_numpy()
        )
    sort_keys = np.hstack(
        (
            listings["bins"][:, order],
            rows["tiebreak"].to_numpy().view(np.uint8).reshape(-1, 8),
        )
    )
    return listings, np.frombuffer(sort_keys.tobytes(), f"S{sort_keys.shape[1]}")


def _bin_and_partition(
    thresholds: Sequence[np.ndarray],
    order: Sequence[int],
    borders: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Bin each batch and range-partition it into one chunk per block."""
    for batch in filter(len, batches):
        listings, sort_keys = _bin_rows(batch, thresholds, order)
        row_to_block = np.searchsorted(borders, sort_keys, "right")
        block_ids, lengths = np.unique(row_to_block, return_counts=True)
        chunks = np.split(
            listings.take(np.argsort(row_to_block)), np.cumsum(lengths)[:-1]
        )
        yield pa.record_batch(
            {
                "block": block_ids.astype(np.int32),
                "listings": [chunk.tobytes() for chunk in chunks],
            }
        )


def _assemble_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge a partition's chunks into one block. Sorting makes each listing's bootstrap counts deterministic."""
    if chunks := [chunk for batch in batches for chunk in batch.to_pylist()]:
        listings = np.sort(
            np.frombuffer(
                b"".join(chunk["listings"] for chunk in chunks), f"S{_LISTING.itemsize}"
            )
        )
        yield pa.record_batch(
            {"block": np.int32([chunks[0]["block"]]), "listings": [listings.tobytes()]}
        )


def create_leaves(first: int, prices: Sequence[float]) -> np.ndarray:
    leaves = np.zeros(len(prices), _NODE)
    leaves["threshold"], leaves["left"], leaves["price"] = (
        np.inf,
        first + np.arange(len(prices)),
        prices,
    )
    return leaves


class _FeatureGroups:
    """Groups of consecutive identical feature rows, so that each group traverses a tree only once."""

    def __init__(self, rows: np.ndarray) -> None:
        is_group_start = np.append(True, (rows[1:] != rows[:-1]).any(1))
        self.values = rows[is_group_start]
        self.of_row = np.cumsum(is_group_start) - 1
        self.lows, self.highs = self.values.min(0), self.values.max(0)

    def leaves(self, tree: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
        """Return the leaf index of each given group, skipping splits that send all rows to the same child."""
        features = tree["feature"].astype(np.intp)
        thresholds = tree["threshold"]
        left_ids = tree["left"].astype(np.intp)
        all_above = self.lows[features] > thresholds
        all_below = self.highs[features] <= thresholds
        jump_targets = np.where(
            all_above | all_below, left_ids + all_above, np.arange(len(tree))
        )
        while ((next_targets := jump_targets[jump_targets]) != jump_targets).any():
            jump_targets = next_targets
        children = jump_targets.take(
            np.stack((left_ids, left_ids + (thresholds < np.inf)), axis=1)
        )
        if self.values.dtype == np.uint8:
            thresholds = np.minimum(thresholds, 255)
        thresholds = thresholds.astype(self.values.dtype)
        flat_values = self.values.ravel()

        offsets = group_ids * self.values.shape[1]
        nodes = np.full(len(group_ids), jump_targets[0])
        level = jump_targets[:1]
        while len(level := children[level[left_ids[level] != level]].ravel()):
            flat_indices = features.take(nodes)
            flat_indices += offsets
            is_above = flat_values.take(flat_indices) > thresholds.take(nodes)
            nodes += nodes
            nodes += is_above
            nodes = children.take(nodes)
        return nodes


class _BoundingBoxes:
    """Bounding boxes of feature groups that share a leaf in every guide tree, and so usually in the other trees too.

    A leaf covers a range of each feature. If both corners of a box reach it, so does every group in that box.
    """

    def __init__(
        self, groups: _FeatureGroups, guide_trees: Sequence[np.ndarray]
    ) -> None:
        group_ids = np.arange(len(groups.values))
        leaf_hashes = np.zeros(len(groups.values), np.int64)
        for tree in guide_trees:
            leaf_hashes = leaf_hashes * 1_000_003 + groups.leaves(tree, group_ids)
        _, self.of_kind, box_sizes = np.unique(
            leaf_hashes, return_inverse=True, return_counts=True
        )
        members = groups.values.take(np.argsort(self.of_kind), 0)
        starts = np.cumsum(box_sizes) - box_sizes
        corners = np.stack(
            [ufunc.reduceat(members, starts) for ufunc in (np.minimum, np.maximum)],
            axis=1,
        )
        self._kinds = groups
        self._corners = _FeatureGroups(corners.reshape(-1, members.shape[1]))

    def labels(self, tree: np.ndarray, node_labels: np.ndarray) -> np.ndarray:
        """Return the label of each group's leaf. Groups are evaluated individually only if the tree splits their box."""
        corner_leaves = self._corners.leaves(tree, np.arange(len(self._corners.values)))
        lower_leaves, upper_leaves = (
            corner_leaves.take(self._corners.of_row).reshape(-1, 2).T
        )
        labels = node_labels.take(lower_leaves).take(self.of_kind)
        if (is_split := lower_leaves != upper_leaves).any():
            group_ids = np.flatnonzero(is_split.take(self.of_kind))
            labels[group_ids] = node_labels.take(self._kinds.leaves(tree, group_ids))
        return labels


def _draw_bootstrap_counts(seed: int, tree: int, block: int, rows: int) -> np.ndarray:
    """Return the number of times each listing in a block appears in a tree's bootstrap sample."""
    random_bits = np.random.PCG64([seed % 2**64, tree, block]).random_raw(
        math.ceil(rows / 4)
    )
    return _POISSON.take(random_bits.view(np.uint16)[:rows])


def bundle_features(sizes: Sequence[int]) -> list[list[int]]:
    """Group features into bundles of at most ``_JOINT_BINS`` bin combinations. Larger features get their own bundle."""
    bundles: list[list[int]] = []
    for feature in np.argsort(sizes, kind="stable").tolist():
        if (
            not bundles
            or math.prod(sizes[other] for other in bundles[-1]) * sizes[feature]
            > _JOINT_BINS
        ):
            bundles.append([])
        bundles[-1].append(feature)
    return bundles


def _aggregate_block_histograms(
    growing: Mapping[int, tuple[np.ndarray, int]],
    sizes: Sequence[int],
    seed: int,
    batches: Iterator[pa.RecordBatch],
    lighter: Mapping[int, np.ndarray] | None = None,
) -> Iterator[pa.RecordBatch]:
    """Yield sparse histograms of sample counts and price sums per block and tree, for the root or the lighter children.

    Counts and sums are packed as the real and imaginary parts of complex numbers, so one pass accumulates both.
    """
    for block_id, payload in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        listings = decode_block(payload)
        row_stats = 1 + 1j * listings["price"]
        groups = _FeatureGroups(listings["bins"])
        spans, starts = (
            groups.highs.astype(int) - groups.lows + 1
        ).tolist(), np.cumsum([0, *sizes[:-1]]) + groups.lows
        bundles, bins = bundle_features(spans), (groups.values - groups.lows).T
        shapes = [[spans[feature] for feature in bundle] for bundle in bundles]
        joint_bins = [
            np.ravel_multi_index(bins[bundle], shape).astype(np.uint8)
            for bundle, shape in zip(bundles, shapes)
        ]
        bin_ids = np.concatenate(
            [
                starts[feature] + np.arange(spans[feature])
                for bundle in bundles
                for feature in bundle
            ]
        )
        boxes = _BoundingBoxes(
            groups, [tree for tree, _ in islice(growing.values(), _GUIDE_TREES)]
        )
        records = []
        for tree_id, (tree, _) in growing.items():
            target_nodes = lighter[tree_id] if lighter else _ROOT
            node_to_position = np.full(len(tree), -1)
            node_to_position[target_nodes[target_nodes >= 0]] = np.flatnonzero(
                target_nodes >= 0
            )
            positions = boxes.labels(tree, node_to_position)
            if not (in_target := positions >= 0).any():
                continue
            bootstrap_counts = _draw_bootstrap_counts(
                seed, tree_id, block_id, len(row_stats)
            )
            sampled_rows = np.flatnonzero(
                in_target.take(groups.of_row) & (bootstrap_counts > 0)
            )
            group_ids = groups.of_row.take(sampled_rows)
            stats = row_stats.take(sampled_rows)
            stats *= bootstrap_counts.take(sampled_rows)
            reached, histograms = _build_histograms(
                positions.take(group_ids), group_ids, joint_bins, shapes, stats
            )
            for first_node in range(0, len(target_nodes), _NODES_PER_GROUP):
                low, high = np.searchsorted(
                    reached, (first_node, first_node + _NODES_PER_GROUP)
                )
                if low < high:
                    hist = histograms[:, low:high].ravel()
                    nonzero = np.flatnonzero(hist.real > 0)
                    cells = np.add.outer(
                        bin_ids, (reached[low:high] - first_node) * sum(sizes)
                    )
                    values = hist.take(nonzero)
                    sparse_hist = (
                        cells.take(nonzero).astype(np.int32),
                        values.real.astype(np.int32),
                        values.imag.copy(),
                    )
                    records.append(
                        (
                            tree_id,
                            first_node,
                            block_id,
                            *(array.tobytes() for array in sparse_hist),
                        )
                    )
                if len(records) == _PARTS_PER_BATCH:
                    yield _to_histogram_batch(records)
                    records = []
        if records:
            yield _to_histogram_batch(records)


def _to_histogram_batch(records: Sequence[tuple]) -> pa.RecordBatch:
    *keys, cells, weights, sums = zip(*records)
    columns = [
        *np.int32(keys),
        *(pa.array(column, pa.binary()) for column in (cells, weights, sums)),
    ]
    return pa.record_batch(columns, _TOTAL_FIELDS)


def _build_histograms(
    leaves: np.ndarray,
    group_ids: np.ndarray,
    joint_bins: Sequence[np.ndarray],
    shapes: Sequence[Sequence[int]],
    stats: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaves reached by the sampled groups and histograms of ``stats``, indexed by (bin, reached leaf)."""
    is_reached = np.zeros(leaves.max(initial=0) + 1, bool)
    is_reached[leaves] = True
    reached = np.flatnonzero(is_reached)
    positions = (np.cumsum(is_reached) - 1).take(leaves)
    cells, histograms = np.empty_like(positions), []
    for bins, shape in zip(joint_bins, shapes):
        np.multiply(bins.take(group_ids), np.intp(len(reached)), cells)
        cells += positions
        joint_hist = np.zeros((*shape, len(reached)), complex)
        np.add.at(joint_hist.ravel(), cells, stats)
        while joint_hist.ndim > 2:
            histograms.append(joint_hist.sum(tuple(range(1, joint_hist.ndim - 1))))
            joint_hist = joint_hist.sum(0)
        histograms.append(joint_hist)
    return reached, np.concatenate(histograms)


def _split_nodes(
    sizes: Sequence[int],
    first_open: Mapping[int, int],
    lighter: Mapping[int, np.ndarray],
    goes_on: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each open node's mean price and best split, plus histograms for the next level if ``goes_on`` is true."""
    offsets = np.cumsum([0, *sizes])
    bins = np.arange(sum(sizes))
    schema = pa.schema(
        zip([*_TOTAL_FIELDS, "splits"], [pa.int32()] * 3 + [pa.binary()] * 4)
    )
    records = (record for batch in batches for record in batch.to_pylist())
    for (tree_id, first_node), group in groupby(
        records, itemgetter("tree", "first_node")
    ):
        target_nodes = (lighter[tree_id] if lighter else _ROOT)[
            first_node : first_node + _NODES_PER_GROUP
        ]
        positions, histograms = _derive_child_histograms(
            group, target_nodes - first_open[tree_id], len(bins)
        )
        splits = find_best_splits(sizes, histograms)
        start = offsets[splits["feature"], None]
        left_weights = histograms[0].sum(
            1, where=(start <= bins) & (bins <= start + splits["bin"][:, None])
        )
        splits |= {
            "node": positions + first_open[tree_id],
            "fewer_above": 2 * left_weights > histograms[0, :, : sizes[0]].sum(1),
        }
        rows = [
            {
                "tree": tree_id,
                "splits": np.rec.fromarrays(
                    [splits[name] for name in _SPLIT.names], _SPLIT
                ).tobytes(),
            }
        ]
        group_starts = positions - positions % _NODES_PER_GROUP
        is_parent = (splits["gain"] > 0) & goes_on
        for group_start in np.unique(group_starts[is_parent]).tolist():
            nonzero = np.flatnonzero(
                (histograms[0] > 0)
                & (is_parent & (group_starts == group_start))[:, None]
            )
            cells = (
                np.add.outer((positions - group_start) * len(bins), bins)
                .take(nonzero)
                .astype(np.int32)
            )
            sparse_hist = (
                cells,
                histograms[0].take(nonzero).astype(np.int64),
                histograms[1].take(nonzero),
            )
            rows.append(
                dict(
                    zip(
                        _TOTAL_FIELDS,
                        (
                            tree_id,
                            group_start,
                            _ALL_BLOCKS,
                            *(array.tobytes() for array in sparse_hist),
                        ),
                    )
                )
            )
        yield pa.RecordBatch.from_pylist(rows, schema)


def _derive_child_histograms(
    records: Iterator[dict], lighter: np.ndarray, num_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the level positions of a node group's children and their histograms, indexed by (statistic, child, bin)."""
    histograms = np.zeros((2, 2, len(lighter) * num_bins))
    for record in records:
        is_parent = record["block"] == _ALL_BLOCKS
        cells = np.frombuffer(record["cells"], np.int32).astype(np.intp)
        weights, sums = histograms[:, int(is_parent)]
        weights[cells] += np.frombuffer(
            record["weights"], np.int64 if is_parent else np.int32
        )
        sums[cells] += np.frombuffer(record["sums"])
    histograms[:, 1] -= histograms[:, 0]
    # Zero out any rounding error that the subtraction leaves in empty bins.
    histograms[1, 1] *= histograms[0, 1] > 0
    histograms = histograms.reshape(2, -1, num_bins)
    reached = np.flatnonzero((histograms[0] > 0).any(1))
    return np.append(lighter, lighter ^ 1)[reached], histograms.take(reached, 1)


def find_best_splits(
    sizes: Sequence[int], histograms: np.ndarray
) -> dict[str, np.ndarray]:
    """Return each node's mean and best split, given histograms of weights and sums indexed by (statistic, node, bin)."""
    offsets = np.cumsum([0, *sizes])
    cumulative = [np.cumsum(hist, 2) for hist in np.split(histograms, offsets[1:-1], 2)]
    left = np.concatenate(cumulative, 2)
    right = np.concatenate([hist[:, :, -1:] - hist for hist in cumulative], 2)
    left_means, right_means = (
        sums / np.maximum(weights, 1) for weights, sums in (left, right)
    )
    means_differ = np.abs(left_means - right_means) > _ROUNDING * np.abs(left_means)
    gains = (
        left[0]
        * right[0]
        / (left[0] + right[0])
        * (left_means - right_means) ** 2
        * means_differ
    )
    best_bins = gains.argmax(1)
    best_indices = (np.arange(len(best_bins)), best_bins)
    features = np.searchsorted(offsets, best_bins, "right") - 1
    return {
        "feature": features,
        "bin": best_bins - offsets[features],
        "gain": gains[best_indices],
        "price": left_means[:, -1],
        "below": left_means[best_indices],
        "above": right_means[best_indices],
    }
