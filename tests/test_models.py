"""Tests for linear models (against exact solutions), tree models (holdout accuracy) and the forest store."""

import json
from functools import partial

import numpy as np
import pytest

from darlake.errors import MissingInputError
from darlake.models import regressors, selection
from darlake.models.forest_store import RUNS_PER_PASS, ForestStore, SavedForest
from darlake.models.preparation import Preparation
from darlake.models.regressors import PriceModel
from darlake.operators.features import MODEL_FEATURES
from darlake.plans import training
from darlake.plans.inputs import clean_rows, build_engineered_features, prepare_datasets
from darlake.session import create_local_dataframe
from darlake.sources.tables import read_table
from tests.support import column, collect_records

# Small tree models for tests that do not depend on model accuracy.
FAST_TREE_TRAINERS = {
    "boosted": partial(regressors.fit_boosted_trees, rounds=3),
    "forest": partial(regressors.fit_forest, trees=10, depth=5),
}


@pytest.fixture(scope="module")
def sets(spark, data_dir):
    return prepare_datasets(spark, data_dir)


@pytest.fixture(scope="module")
def matrix(sets):
    return to_indexed_pandas(sets.rows)


@pytest.fixture(scope="module")
def estimates_of(spark, data_dir, background):
    """Start all training jobs concurrently and return a function that fetches a job's predictions."""
    job_names = (
        "fit_boosted_trees",
        "fit_forest",
        "fit_linear",
        "fit_ridge",
        "fit_lasso",
        "cross_validate",
    )
    futures = {
        name: background.submit(getattr(training, name), spark, data_dir)
        for name in job_names
    }
    return lambda job: to_indexed_pandas(futures[job.__name__].result())


def to_indexed_pandas(df):
    return df.toPandas().set_index("ingest_seq").sort_index()


def r2(actual, predicted):
    return 1 - ((actual - predicted) ** 2).mean() / actual.var(ddof=0)


def fit_predict_linear(train_pdf, eval_pdf, solver=None, penalty=0.0):
    """Fit a linear model on centred training data (ridge by default) and predict prices for `eval_pdf`."""
    x = train_pdf[list(MODEL_FEATURES)].to_numpy(float)
    y = train_pdf.prix.to_numpy()
    centred = x - x.mean(0)
    gram = centred.T @ centred
    moments = centred.T @ (y - y.mean())
    weights = (
        solver(gram, moments)
        if solver
        else np.linalg.lstsq(gram + penalty * np.eye(len(gram)), moments)[0]
    )
    return (
        eval_pdf[list(MODEL_FEATURES)].to_numpy(float) - x.mean(0)
    ) @ weights + y.mean()


def least_squares_test_r2(matrix):
    train = matrix[matrix.split == "train"]
    test = matrix[matrix.split == "test"]
    return r2(test.prix, fit_predict_linear(train, test))


@pytest.mark.parametrize(
    ("job", "penalty"), [(training.fit_linear, 0.0), (training.fit_ridge, 1.0)]
)
def test_least_squares_matches_closed_form(estimates_of, matrix, job, penalty):
    result = estimates_of(job)
    train = matrix[matrix.split == "train"]
    assert result.split.equals(matrix.split)
    expected = fit_predict_linear(train, matrix, penalty=penalty)
    assert np.abs(result.prix_predit - expected).max() < 1e-7 * train.prix.mean()


def test_lasso_matches_coordinate_descent(estimates_of, matrix):
    train = matrix[matrix.split == "train"]

    def solve_lasso(gram, moments):
        weights = np.zeros(len(gram))
        for index in list(range(len(gram))) * 5_000:
            rho = (
                moments[index]
                - gram[index] @ weights
                + gram[index, index] * weights[index]
            )
            weights[index] = (
                np.sign(rho) * max(abs(rho) - 100 * len(train), 0) / gram[index, index]
            )
        return weights

    predictions = estimates_of(training.fit_lasso).prix_predit
    assert (
        np.abs(predictions - fit_predict_linear(train, matrix, solve_lasso)).max()
        < 1e-4 * train.prix.mean()
    )


@pytest.mark.parametrize(
    ("fit", "penalty"), [(regressors.fit_linear, 0.0), (regressors.fit_ridge, 1.0)]
)
def test_least_squares_handles_constant_features(sets, fit, penalty):
    train_df = sets.train.where("source_enc = 1 AND piscine = 0")
    scored = to_indexed_pandas(fit(train_df).predict(train_df))
    expected = fit_predict_linear(scored, scored, penalty=penalty)
    assert np.abs(scored.prix_predit - expected).max() < 1e-6 * scored.prix.mean()


def test_forest_is_independent_of_input_partitioning(sets):
    def fit_predict(train_df):
        return column(
            FAST_TREE_TRAINERS["forest"](train_df).predict(sets.test), "prix_predit"
        )

    assert fit_predict(sets.train) == fit_predict(sets.train.repartition(5))


def test_forest_is_independent_of_core_count(spark, sets, monkeypatch):
    def fit_predict(num_cores):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", num_cores)
        return column(
            FAST_TREE_TRAINERS["forest"](sets.train).predict(sets.test), "prix_predit"
        )

    monkeypatch.setattr(regressors, "_ROWS_PER_TASK", 1000)
    assert fit_predict(1) == fit_predict(64)


def test_forest_predicts_exact_prices_for_repeated_listings(spark):
    schema = {
        "ingest_seq": "bigint",
        "prix": "double",
        **dict.fromkeys(MODEL_FEATURES, "double"),
    }
    areas = [60.0, 90.0, 120.0, 150.0] * 500
    defaults = dict.fromkeys(MODEL_FEATURES, 0.0)
    rows = [
        defaults | {"ingest_seq": seq, "surface_m2": area, "prix": 1e4 * area}
        for seq, area in enumerate(areas)
    ]
    df = create_local_dataframe(spark, rows, schema)
    assert column(regressors.fit_forest(df, trees=10).predict(df), "prix_predit") == [
        row["prix"] for row in rows
    ]


def test_saved_forest_averages_all_runs_and_limits_runs_loaded_per_pass(
    spark, sets, tmp_path, monkeypatch
):
    run_dirs = [f"{tmp_path}/{run}" for run in range(3)]
    predictions = []
    for seed, run_dir in enumerate(run_dirs):
        model = regressors.fit_forest(sets.train, trees=10, depth=2, seed=seed)
        model.save(spark, run_dir)
        predictions.append(column(model.predict(sets.test), "prix_predit"))
    run_counts, load = [], PriceModel.load
    monkeypatch.setattr(
        PriceModel,
        "load",
        lambda session, *runs: run_counts.append(len(runs)) or load(session, *runs),
    )
    scored_df = SavedForest((run_dirs * 7)[:20]).predict(sets.test)
    assert column(scored_df, "prix_predit") == pytest.approx(
        np.average(predictions, axis=0, weights=[7, 7, 6])
    )
    assert (max(run_counts), sum(run_counts)) == (RUNS_PER_PASS, 20)


def test_reloaded_best_model_reproduces_predictions_and_reports_residuals(
    spark, data_dir, matrix, tmp_path
):
    models = {
        "ridge": regressors.fit_ridge,
        "stumps": partial(regressors.fit_forest, trees=10, depth=1),
    }
    scored = to_indexed_pandas(
        training.score_with_best_model(spark, data_dir, str(tmp_path), models)
    )
    assert list(scored.index) == column(
        clean_rows(spark, data_dir), "ingest_seq"
    ) and set(scored.modele) == {"ridge"}
    expected = fit_predict_linear(matrix[matrix.split == "train"], matrix, penalty=1.0)
    assert (
        scored.prix_predit.notna().all()
        and np.abs(scored.prix_predit[matrix.index] - expected).max() < 1
    )

    test = scored[scored.split == "test"]
    residuals = test.prix - test.prix_predit
    assert (
        test.erreur.equals(residuals.round())
        and scored.bin_no.count() == (matrix.split == "test").sum()
    )
    assert (*set(test.residual_mean), *set(test.residual_std)) == pytest.approx(
        (residuals.mean(), residuals.std())
    )
    bin_counts = column(
        spark.read.parquet(f"{tmp_path}/leaderboard/residuals"),
        "nb_values",
        order="bin_no",
    )
    assert (
        bin_counts
        == list(np.histogram(residuals, 15)[0])
        == list(np.bincount(test.bin_no.astype(int))[1:])
    )


def test_cross_validation_returns_out_of_fold_predictions(estimates_of, matrix):
    result = estimates_of(training.cross_validate)
    train = matrix[matrix.split == "train"]
    assert result.index.equals(train.index)
    scores = []
    for fold in range(1, 6):
        fold_mask = result.fold == fold
        expected = fit_predict_linear(train[~fold_mask], train[fold_mask], penalty=1.0)
        scores.append(r2(train.prix[fold_mask], expected))
        assert (
            0.15 < fold_mask.mean() < 0.25
            and np.abs(result.prix_predit[fold_mask] - expected).max() < 1
        )
        assert result.fold_r2[fold_mask].unique() == pytest.approx([scores[-1]])
    assert result[
        ["cv_r2_mean", "cv_r2_std"]
    ].drop_duplicates().to_numpy() == pytest.approx(
        np.array([[np.mean(scores), np.std(scores)]])
    )


def test_ranking_rounds_scores_breaks_ties_by_name_and_flags_overfitting(spark):
    scores = {
        "b": (0.9, 0.70004),
        "a": (0.9001, 0.69996),
        "c": (0.8, 0.8),
        "d": (1.0, None),
    }
    rows = (
        {"modele": name, "r2_train": train, "r2_test": test}
        for name, (train, test) in scores.items()
    )
    ranked = collect_records(
        selection.rank_models(
            create_local_dataframe(spark, rows, selection.LEADERBOARD_SCHEMA)
        ),
        "rank_no",
    )
    assert [row["modele"] for row in ranked] == ["c", "a", "b", "d"]
    assert [row["modele"] for row in ranked if row["overfit"]] == ["a"]


def test_leaderboard_saves_best_model_and_reports_all_models(
    spark, data_dir, sets, matrix, tmp_path
):
    models = {**selection.MODELS, **FAST_TREE_TRAINERS}
    ranking = collect_records(
        training.model_leaderboard(spark, data_dir, str(tmp_path), models), "rank_no"
    )
    by_name = {row["modele"]: row for row in ranking}
    assert by_name["linear"]["r2_test"] == round(least_squares_test_r2(matrix), 4)
    assert len(by_name) == 5 and all(
        0.5 < row["cv_r2_mean"] < 1 and row["mae"] <= row["rmse"] for row in ranking
    )

    report = json.loads(next(tmp_path.glob("leaderboard/report/*.json")).read_text())
    assert (report["best_model"], report["results"]) == (ranking[0]["modele"], ranking)
    saved_model = PriceModel.load(
        spark, f"{tmp_path}/leaderboard/{report['best_model']}"
    )
    assert (
        round(selection.score_splits(saved_model, sets)["r2_test"], 4)
        == ranking[0]["r2_test"]
    )


def test_surface_area_has_highest_feature_importance(sets):
    ranked = collect_records(
        selection.feature_importance(sets, FAST_TREE_TRAINERS), "rank_no"
    )
    assert (
        ranked[0]["feature"] == "surface_m2"
        and [row["is_top5"] for row in ranked] == [True] * 5 + [False] * 8
    )
    assert sum(row["importance"] for row in ranked) == pytest.approx(1)


def test_every_clean_listing_is_scored(spark, tiny_dir):
    scored = to_indexed_pandas(training.score_new_listings(spark, tiny_dir))
    assert list(scored.index) == column(clean_rows(spark, tiny_dir), "ingest_seq")
    assert scored.prix.isna().any() and scored.prix_predit.notna().all()


def test_incremental_runs_add_trees_for_unseen_urls_only(spark, data_dir, tmp_path):
    runs = collect_records(
        training.retrain_incremental(spark, data_dir, str(tmp_path)), "run_no"
    )
    assert [(run["run_mode"], run["trained"], run["n_trees"]) for run in runs] == [
        ("COMPLET", True, 100),
        ("INCRÉMENTAL", True, 200),
        ("INCRÉMENTAL", False, 200),
    ]
    assert (
        runs[0]["input_rows"] + runs[1]["input_rows"]
        == build_engineered_features(spark, data_dir).count()
    )
    assert min(runs[0]["r2_score"], runs[1]["r2_score"]) > 0.5
    assert (runs[2]["fitted_rows"], runs[2]["r2_score"]) == (0, None)

    first, second = (
        Preparation.read(spark, f"{tmp_path}/model/runs/run-00000{run}/features")
        for run in (1, 2)
    )
    seen_urls = set(column(first.train, "url"))
    assert (
        second.train_rows
        > runs[1]["fitted_rows"]
        == sum(url not in seen_urls for url in column(second.train, "url"))
    )
    assert [
        path.parts[-3] for path in tmp_path.glob("model/runs/*/features/state")
    ] == ["run-000001"]


def test_forest_generalizes_to_holdout_listings(spark, data_dir):
    scores = {
        (row.split, row.kept): row
        for row in training.holdout_forest_scores(spark, data_dir).collect()
    }
    assert (
        sum(row.nb_rows for row in scores.values())
        == build_engineered_features(spark, data_dir).count()
    )
    assert 0.6 < scores["test", True].r2_score < scores["train", True].r2_score


def test_loading_empty_store_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no trained model"):
        ForestStore(spark, str(tmp_path)).load()


@pytest.mark.parametrize("job", [training.fit_forest, training.fit_boosted_trees])
def test_tree_models_are_competitive_with_linear_baseline_on_test_set(
    estimates_of, matrix, job
):
    result = estimates_of(job)
    test = result[result.split == "test"]
    assert result.index.equals(matrix.index) and np.isfinite(result.prix_predit).all()
    assert r2(test.prix, test.prix_predit) > least_squares_test_r2(matrix) - 0.05
