"""Tests for large-scale binned random forests, with MLlib trees as the reference. All listings are synthetic."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import functions as F

from darlake.models import binned_forest, forest_store, regressors
from darlake.models.binned_forest import BinnedForest
from darlake.models.regressors import PriceModel
from darlake.operators.features import MODEL_FEATURES
from darlake.plans.inputs import clean_rows, build_engineered_features
from tests.support import column, listing, write_tables

fit_binned = partial(regressors.fit_forest, mllib_rows=0)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(binned_forest, "_ROWS_PER_BLOCK", 700)
    monkeypatch.setattr(binned_forest, "_NODES_PER_GROUP", 3)


@pytest.fixture(scope="module")
def homes(spark):
    rng = np.random.default_rng(1)
    cardinalities = {
        "surface_m2": 120,
        "ville_enc": 40,
        "type_bien_enc": 5,
        "etage_num": 9,
    }
    pdf = pd.DataFrame(
        {
            name: rng.integers(cardinalities.get(name, 2), size=4000)
            for name in MODEL_FEATURES
        }
    )
    pdf["prix"] = (
        (30 + pdf.surface_m2) * (8e3 + 150 * pdf.ville_enc)
        + 3e5 * pdf.piscine
        + 4e4 * pdf.etage_num
    )
    pdf["prix"] += 9e4 * pdf.type_bien_enc + rng.normal(0, 3e4, len(pdf))
    return spark.createDataFrame(pdf.assign(ingest_seq=pdf.index, source_enc=1))


def predict_prices(model, df):
    return column(model.predict(df), "prix_predit")


def test_large_dataset_trains_all_trees_in_one_pass_per_level(spark, monkeypatch):
    df_class = type(spark.range(0))
    output_schemas = []
    map_in_arrow = df_class.mapInArrow

    def spy_map_in_arrow(df, func, schema):
        output_schemas.append(schema)
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(df_class, "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr(
        regressors.RandomForestRegressor,
        "fit",
        lambda *_: pytest.fail("a pass per member"),
    )
    features = dict.fromkeys(MODEL_FEATURES, F.lit(0.0)) | {
        "surface_m2": F.col("ingest_seq") % 4 * 30.0 + 60
    }
    train_df = (
        spark.range(300_000)
        .toDF("ingest_seq")
        .withColumns(features)
        .withColumn("prix", F.col("surface_m2") * 1e4)
    )
    model = regressors.fit_forest(train_df, trees=30, depth=2)
    assert output_schemas.count(binned_forest._TOTALS) == 2
    assert [len(member.trees) for member in model.members] == [10, 10, 10]
    assert model.predict(train_df).where("prix_predit = prix").count() == 300_000


@pytest.mark.parametrize("depth", [0, 6])
def test_forest_without_bootstrap_matches_mllib_decision_tree(
    homes, small_blocks, monkeypatch, depth
):
    monkeypatch.setattr(binned_forest, "_POISSON", np.ones(2**16, np.uint8))
    tree = DecisionTreeRegressor(labelCol="prix", maxDepth=depth, maxBins=128).fit(
        regressors._assemble_features(homes)
    )
    model = fit_binned(homes, 10, depth)
    mllib_model = PriceModel([tree])
    assert predict_prices(model, homes) == pytest.approx(
        predict_prices(mllib_model, homes), rel=1e-12
    )
    assert model.importances() == pytest.approx(mllib_model.importances(), abs=1e-9)
    assert model.importances()["source_enc"] == 0


def test_trees_depend_on_seed_but_not_partitioning_or_parallelism(
    spark, homes, small_blocks, monkeypatch
):
    def fit_and_serialize(df, seed):
        return [tree.tobytes() for tree in fit_binned(df, 10, 3, seed).members[0].trees]

    expected = fit_and_serialize(homes, 1)
    assert len({*expected, *fit_and_serialize(homes, 2)}) == 20
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    assert fit_and_serialize(homes.repartition(5), 1) == expected


def test_rows_with_identical_features_span_blocks_and_are_sampled_independently(
    homes, small_blocks, monkeypatch
):
    materialized_dfs = []
    materialize = binned_forest.materialize
    monkeypatch.setattr(
        binned_forest,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[0],
    )
    train_df = homes.withColumns(dict.fromkeys(MODEL_FEATURES, F.lit(1.0)))
    root_predictions = [
        tree["price"].item()
        for member in fit_binned(train_df, 100).members
        for tree in member.trees
    ]
    blocks = [
        np.frombuffer(row.listings, binned_forest._LISTING)["price"]
        for row in materialized_dfs[0].collect()
    ]
    prices = np.sort(column(train_df, "prix"))
    assert (
        np.array_equal(np.sort(np.concatenate(blocks)), prices)
        and max(map(len, blocks)) <= 700
    )
    assert np.std(root_predictions) == pytest.approx(
        prices.std() / len(prices) ** 0.5, rel=0.25
    )


def test_bootstrap_counts_are_poisson_and_independent_across_trees_and_blocks():
    counts = [
        binned_forest._draw_bootstrap_counts(42, tree_id, block_id, 200_001)
        for tree_id, block_id in ((0, 0), (0, 1), (1, 0))
    ]
    assert np.bincount(counts[0].astype(int))[:4] / 200_001 == pytest.approx(
        [0.368, 0.368, 0.184, 0.061], abs=0.004
    )
    assert np.cov(counts) == pytest.approx(np.eye(3), abs=0.02)


def test_frequent_value_gets_own_bin_without_reducing_bin_count():
    thresholds = binned_forest._compute_thresholds(
        np.append(np.arange(1000.0), np.full(500, 300.0)), 128
    )
    assert (
        len(thresholds) == 127
        and (np.diff(thresholds) > 0).all()
        and {299.5, 300.5} <= set(thresholds)
    )


def test_reloaded_ensemble_averages_binned_and_mllib_forests(spark, homes, tmp_path):
    models = [fit_binned(homes, 10, 3), regressors.fit_forest(homes, 10, 2)]
    for i, model in enumerate(models):
        model.save(spark, f"{tmp_path}/{i}")
    ensemble = PriceModel.load(spark, f"{tmp_path}/0", f"{tmp_path}/1")
    assert (
        predict_prices(ensemble, homes)
        == np.mean([predict_prices(model, homes) for model in models], axis=0).tolist()
    )
    assert (
        ensemble.importances()
        == PriceModel([model.members[0] for model in models]).importances()
    )
    assert predict_prices(ensemble, homes.where("prix < 0")) == []


def test_store_trains_incrementally_and_scores_with_binned_forests(
    spark, tmp_path, monkeypatch
):
    areas = [60.0 + seq % 4 * 20 for seq in range(400)]
    raw_rows = [
        listing(seq, surface_m2=area, prix=1e4 * area) for seq, area in enumerate(areas)
    ]
    data_dir = write_tables(spark, tmp_path / "tables", raw_listings=raw_rows)
    monkeypatch.setattr(forest_store, "fit_forest", fit_binned)
    store = forest_store.ForestStore(spark, f"{tmp_path}/model", 2, 3)
    features_df = build_engineered_features(spark, data_dir)
    store.train(features_df.where("ingest_seq < 200"))
    report = store.train(features_df.where("ingest_seq >= 200"), incremental=True)
    assert [(epoch["n_trees"], epoch["loss"]) for epoch in report["epoch_log"]] == [
        (30, 0),
        (40, 0),
    ]
    assert column(store.load().score(clean_rows(spark, data_dir)), "prix_predit") == [
        1e4 * area for area in areas
    ]


def test_histograms_are_batched_across_trees_and_include_all_samples():
    listings = np.zeros(3, binned_forest._LISTING)
    bins_per_feature = [2] * len(MODEL_FEATURES)
    listings["bins"][2], listings["price"] = 1, [1e5, 2e5, 7e5]
    block = pa.record_batch({"block": [4], "listings": [listings.tobytes()]})
    roots = {
        tree_id: (binned_forest.create_leaves(0, [0.0]), 0) for tree_id in range(100)
    }
    batches = list(
        binned_forest._aggregate_block_histograms(roots, bins_per_feature, 42, [block])
    )
    assert len(batches) <= 7
    actual = {
        row["tree"]: (
            np.frombuffer(row["weights"], np.int32).sum(),
            np.frombuffer(row["sums"]).sum(),
        )
        for row in pa.Table.from_batches(batches).to_pylist()
    }
    weights_by_tree = {
        tree_id: binned_forest._draw_bootstrap_counts(42, tree_id, 4, 3).astype(int)
        * len(bins_per_feature)
        for tree_id in roots
    }
    assert actual == {
        tree_id: (weights.sum(), weights @ listings["price"])
        for tree_id, weights in weights_by_tree.items()
        if weights.any()
    }
    assert len(actual) < len(roots)


def test_levels_below_root_aggregate_at_most_half_of_samples(
    homes, small_blocks, monkeypatch
):
    map_in_arrow = type(homes).mapInArrow
    level_weights = []

    def spy_map_in_arrow(df, func, schema):
        mapped_df = map_in_arrow(df, func, schema)
        if schema == binned_forest._TOTALS:
            level_weights.append(
                sum(
                    np.frombuffer(row.weights, np.int32).sum()
                    for row in mapped_df.collect()
                )
            )
        return mapped_df

    monkeypatch.setattr(type(homes), "mapInArrow", spy_map_in_arrow)
    fit_binned(homes, 10, 3)
    root_weight, *non_root_weights = level_weights
    assert len(non_root_weights) == 2 and all(
        0 < weight <= root_weight / 2 for weight in non_root_weights
    )


def test_node_means_and_splits_match_brute_force(homes, small_blocks):
    locality_key = regressors._ALIKE_TOGETHER
    depth = 5
    thresholds, blocks = binned_forest.build_binned_blocks(homes, 128, 7, locality_key)
    blocks = {
        row.block: binned_forest.decode_block(row.listings) for row in blocks.collect()
    }
    listings = np.concatenate(list(blocks.values()))

    def compute_best_gain(weights):
        gains = []
        for bins in listings["bins"].T:
            counts, sums = (
                np.cumsum(np.bincount(bins, weights * measure))
                for measure in (1, listings["price"])
            )
            valid_splits = (counts > 0) & (counts < counts[-1])
            split_scores = sums[valid_splits] ** 2 / counts[valid_splits] + (
                sums[-1] - sums[valid_splits]
            ) ** 2 / (counts[-1] - counts[valid_splits])
            gains.extend(split_scores - sums[-1] ** 2 / counts[-1])
        return max(gains)

    for tree_id, tree in enumerate(
        binned_forest.grow_trees(homes, 20, depth, 128, 7, locality_key)
    ):
        bootstrap_counts = [
            binned_forest._draw_bootstrap_counts(7, tree_id, block_id, len(rows))
            for block_id, rows in blocks.items()
        ]
        node_weights = [np.concatenate(bootstrap_counts).astype(float)]
        assert len(tree) == 2 ** (depth + 1) - 1
        for node, weights in zip(tree, node_weights, strict=True):
            assert node["price"] == pytest.approx(
                np.average(listings["price"], weights=weights), rel=1e-12
            )
            if node["gain"]:
                assert node["gain"] == pytest.approx(
                    compute_best_gain(weights), rel=1e-9
                )
                split_bin = np.searchsorted(
                    thresholds[node["feature"]], node["threshold"]
                )
                right_mask = listings["bins"][:, node["feature"]] > split_bin
                node_weights += [weights * ~right_mask, weights * right_mask]
