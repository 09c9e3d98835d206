"""Tests for random forest partitioning, sorting and concurrency on large tables, using synthetic listings."""

import time
from functools import partial

import pytest
from pyspark.sql import functions as F

from darlake.models import regressors
from darlake.models.forest_store import ForestStore
from darlake.operators.features import MODEL_FEATURES
from darlake.plans import training
from darlake.plans.inputs import build_engineered_features
from darlake.session import run_concurrently, stage
from tests.support import listing, write_tables


def make_training_df(spark, num_rows):
    seq = F.col("ingest_seq")
    varying_features = {
        "surface_m2": seq * 37 % 101 + 30.0,
        "ville_enc": seq % 7,
        "type_bien_enc": seq % 3,
    }
    df = spark.range(num_rows, numPartitions=1).toDF("ingest_seq")
    features_df = df.withColumns(
        dict.fromkeys(MODEL_FEATURES, F.lit(0.0)) | varying_features
    )
    return features_df.withColumn("prix", F.col("surface_m2") * 1e4 + seq)


@pytest.fixture
def points_of(monkeypatch):
    """Return a function that collects the training partitions passed to MLlib, at 1/1000 of the default task size."""
    monkeypatch.setattr(regressors, "_ROWS_PER_TASK", 100)
    monkeypatch.setattr(
        regressors.RandomForestRegressor,
        "fit",
        lambda _, train_df: train_df.rdd.glom().collect(),
    )
    return lambda df: regressors.fit_forest(df, trees=10).members[0]


@pytest.fixture
def listings_dir(spark, tmp_path):
    surfaces = [60.0 + seq * 7 % 50 for seq in range(100)]
    rows = [
        listing(seq, surface_m2=surface, prix=1e4 * surface)
        for seq, surface in enumerate(surfaces)
    ]
    return write_tables(spark, tmp_path / "tables", raw_listings=rows)


@pytest.fixture
def sorted_passes(spark, monkeypatch):
    """Record the columns of each checkpoint sorted by ascending surface area (equivalent to price order in this data)."""
    dataframe_class = type(spark.range(0))
    recorded_columns = []
    original_checkpoint = dataframe_class.checkpoint

    def record_checkpoint(df):
        checkpointed_df = original_checkpoint(df)
        if "prix" in checkpointed_df.columns and (
            prices := [row.prix for row in checkpointed_df.collect()]
        ) == sorted(prices):
            recorded_columns.append(checkpointed_df.columns)
        return checkpointed_df

    monkeypatch.setattr(dataframe_class, "checkpoint", record_checkpoint)
    return recorded_columns


def test_fit_forest_repartitions_all_rows_into_few_large_partitions(spark, points_of):
    df = make_training_df(spark, 2500)
    partitions = points_of(df)
    assert len(partitions) == 3
    assert sorted(
        point.label for partition in partitions for point in partition
    ) == sorted(row.prix for row in df.collect())


def test_concurrent_fits_are_limited_across_forests(spark, monkeypatch):
    active_fits, concurrency_samples = [], []

    def fake_fit(estimator, _):
        active_fits.append(estimator)
        time.sleep(0.3)
        concurrency_samples.append(len(active_fits))
        active_fits.remove(estimator)

    monkeypatch.setattr(regressors, "_ROWS_PER_TASK", 100)
    monkeypatch.setattr(regressors.RandomForestRegressor, "fit", fake_fit)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    run_concurrently(
        spark,
        *[partial(regressors.fit_forest, make_training_df(spark, 2000), trees=40)] * 3,
    )
    assert len(concurrency_samples) == 12 and max(concurrency_samples) <= 2


def test_large_training_set_is_sorted_within_partitions_regardless_of_input_partitioning(
    spark, points_of
):
    feature_indices = [
        MODEL_FEATURES.index(name)
        for name in ("type_bien_enc", "surface_m2", "ville_enc")
    ]
    partitions = points_of(make_training_df(spark, 2500))
    for partition in partitions:
        sort_keys = [
            [point.features[index] for index in feature_indices] for point in partition
        ]
        assert sort_keys == sorted(sort_keys)
    assert points_of(make_training_df(spark, 2500).repartition(5)) == partitions


def test_small_training_set_is_fitted_in_ingest_order(spark, points_of):
    df = make_training_df(spark, 100)
    (points,) = points_of(df.repartition(5))
    assert [point.label for point in points] == [row.prix for row in df.collect()]


def test_predict_sorts_by_features_without_changing_predictions(spark):
    df = make_training_df(spark, 300)
    model = regressors.fit_forest(df, trees=10, depth=3)
    scored_rows = model.predict(df).collect()
    sort_keys = [
        (row.type_bien_enc, row.surface_m2, row.ville_enc) for row in scored_rows
    ]
    assert sort_keys == sorted(sort_keys)
    expected_df = (
        model.members[0]
        .transform(regressors._assemble_features(df))
        .select("ingest_seq", "prediction")
    )
    assert sorted((row.ingest_seq, row.prix_predit) for row in scored_rows) == sorted(
        map(tuple, expected_df.collect())
    )


def test_best_forest_scores_sorted_listings_before_join(
    spark, listings_dir, sorted_passes
):
    models = {"forest": partial(regressors.fit_forest, trees=10, depth=1)}
    assert (
        training.score_with_best_model(spark, listings_dir, models=models).count()
        == 100
    )
    assert any("prix_predit" in columns for columns in sorted_passes)


def test_existing_and_new_trees_both_score_sorted_listings(
    spark, listings_dir, sorted_passes, tmp_path
):
    store = ForestStore(spark, f"{tmp_path}/model", epochs=1, depth=1)
    df = build_engineered_features(spark, listings_dir)
    store.train(df.filter("ingest_seq < 50"))
    sorted_passes.clear()
    assert store.train(df.filter("ingest_seq >= 50"), incremental=True)["n_trees"] == 20
    assert [columns[-1] for columns in sorted_passes] == ["vote_sum", "votes"]


def test_training_does_not_copy_materialized_input(spark, listings_dir, tmp_path):
    store = ForestStore(spark, f"{tmp_path}/model", epochs=1, depth=1)
    df = stage(build_engineered_features(spark, listings_dir))
    copied_run = store.train(df)
    direct_run = store.train(df, stored=True)
    assert [folder.parent.name for folder in tmp_path.glob("model/runs/*/input")] == [
        "run-000001"
    ]
    assert direct_run["trained"] and all(
        direct_run[name] == copied_run[name]
        for name in ("input_rows", "steps", "epoch_log")
    )
