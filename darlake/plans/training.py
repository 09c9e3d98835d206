"""Jobs that train, compare and apply price models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.models import regressors, selection
from darlake.models.forest_store import DEPTH, TREES_PER_RUN, ForestStore
from darlake.models.preparation import Preparation
from darlake.operators.evaluation import (
    regression_metrics,
    residual_summary,
    with_residuals,
)
from darlake.operators.features import FeatureState
from darlake.operators.joins import lookup_join
from darlake.operators.ordering import with_row_number
from darlake.plans.inputs import (
    clean_rows,
    build_engineered_features,
    resolve_output_dir,
    prepare_datasets,
    train_from_scratch,
)
from darlake.plans.preparation import holdout_features
from darlake.session import materialize, ensure_parallelism, stage
from darlake.sources.tables import read_table


def fit_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit ordinary least squares on the training set and score every prepared listing."""
    return _fit_and_predict(spark, data_dir, regressors.fit_linear)


def fit_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ridge model with penalty 1 on the training set and score every prepared listing."""
    return _fit_and_predict(spark, data_dir, regressors.fit_ridge)


def fit_lasso(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a lasso model with penalty 100 on the training set and score every prepared listing."""
    return _fit_and_predict(spark, data_dir, regressors.fit_lasso)


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 200-tree random forest on the training set and score every prepared listing."""
    return _fit_and_predict(spark, data_dir, regressors.fit_forest)


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit 200 gradient-boosted trees on the training set and score every prepared listing."""
    return _fit_and_predict(spark, data_dir, regressors.fit_boosted_trees)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5-fold cross-validation on the ridge model and return all out-of-fold predictions."""
    datasets = prepare_datasets(spark, data_dir)
    out_of_fold = selection.predict_out_of_fold(datasets.train, regressors.fit_ridge)
    predictions = materialize(
        out_of_fold.select("ingest_seq", "fold", "prix", "prix_predit")
    )
    scored = lookup_join(
        predictions, materialize(selection.score_folds(predictions)), ["fold"]
    )
    return scored.select(*predictions.columns, "fold_r2", "cv_r2_mean", "cv_r2_std")


def holdout_forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the random forest on held-out listings, with statistics fitted on training rows only.

    The split is by URL: a listing recurs across batches, so a row-level split would leak duplicates into
    the test set and inflate the scores. Outliers are reported separately, with ``kept`` set to false.
    """
    features = stage(holdout_features(spark, data_dir).drop("url"))
    model = regressors.fit_forest(
        features.filter(F.col("kept") & (F.col("split") == "train")),
        TREES_PER_RUN,
        DEPTH,
    )
    return regression_metrics(
        model.predict(ensure_parallelism(features)), ["split", "kept"], actual="prix"
    )


def model_leaderboard(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: selection.ModelFitters = selection.MODELS,
) -> DataFrame:
    """Train, cross-validate and rank five models, then save the best one along with a JSON report."""
    leaderboard, _ = _rank_and_save(
        spark, data_dir, resolve_output_dir(spark, out_dir), models, selection.FOLDS
    )
    return leaderboard


def score_with_best_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    models: selection.ModelFitters = selection.MODELS,
) -> DataFrame:
    """Save and reload the best of the five models, score every clean listing, and add test set residuals.

    A histogram of the test residuals is written to ``residuals``, next to the model.
    """
    root = resolve_output_dir(spark, out_dir)
    _, datasets = _rank_and_save(spark, data_dir, root, models, folds=None)
    model_name, estimator = selection.load_best_model(spark, f"{root}/leaderboard")
    predictions = estimator.score(clean_rows(spark, data_dir)).select(
        "ingest_seq", "url", "prix", "prix_predit"
    )
    with_split = materialize(predictions).join(
        datasets.rows.select("ingest_seq", "split"), "ingest_seq", "left"
    )
    model_col = F.lit(model_name).alias("modele")
    scored = materialize(
        with_split.select(
            "ingest_seq", "url", model_col, "split", "prix", "prix_predit"
        )
    )
    is_test = F.col("split") == "test"
    stage(
        residual_summary(scored.filter(is_test), "modele", actual="prix"),
        f"{root}/leaderboard/residuals",
    )
    return with_residuals(scored, is_test)


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by their importance in the better of the two tree models."""
    return selection.feature_importance(prepare_datasets(spark, data_dir))


def train_price_forest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the production forest from scratch, save and log it, and return its learning curve."""
    store = ForestStore(spark, f"{resolve_output_dir(spark, out_dir)}/model")
    run_id = train_from_scratch(spark, data_dir, store)
    run_report = store.reports().filter(F.col("run_id") == run_id)
    epochs = run_report.select(
        "run_mode", "train_rows", "test_rows", F.inline("epoch_log")
    )
    return epochs.select(
        "epoch",
        "n_trees",
        "run_mode",
        "train_rows",
        "test_rows",
        "accuracy",
        "loss",
        "mae",
    )


def retrain_incremental(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on the older half of the batches, then twice incrementally on the newer half. The replay is skipped."""
    store = ForestStore(spark, f"{resolve_output_dir(spark, out_dir)}/model")
    batches = read_table(spark, data_dir, "raw_listings").select("batch_at").distinct()
    ranked_batches = with_row_number(batches, ["batch_at"], "place")
    cutoff = (
        ranked_batches.filter(F.col("place") == (ranked_batches.count() + 1) // 2)
        .select("batch_at")
        .scalar()
    )
    features = stage(build_engineered_features(spark, data_dir))
    older = features.filter(F.col("batch_at") <= cutoff)
    newer = features.filter(F.col("batch_at") > cutoff)

    first_run_id = store.train(older, stored=True)["run_id"]
    store.train(newer, incremental=True, stored=True)
    store.train(newer, incremental=True, stored=True)
    runs = store.reports().withColumn(
        "run_no", (F.col("run_id") - first_run_id + 1).cast("int")
    )
    return runs.filter(F.col("run_no") > 0).select(
        "run_no",
        "run_mode",
        "input_rows",
        "trained",
        "n_trees",
        "fitted_rows",
        "r2_score",
    )


def score_new_listings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train, save and reload the forest, then score every clean listing, including those without a price."""
    store = ForestStore(spark, f"{resolve_output_dir(spark, out_dir)}/model")
    clean_listings = stage(
        clean_rows(spark, data_dir).drop(
            "id_annonce", "titre", "description", "date_scraping"
        )
    )
    train_from_scratch(spark, data_dir, store, clean=clean_listings)
    scored = store.load().score(ensure_parallelism(clean_listings))
    return scored.select("ingest_seq", "url", "prix", "known_city", "prix_predit")


def _rank_and_save(
    spark: SparkSession,
    data_dir: str,
    root: str,
    models: selection.ModelFitters,
    folds: int | None,
) -> tuple[DataFrame, Preparation]:
    datasets = prepare_datasets(spark, data_dir, root)
    leaderboard, fitted = selection.build_leaderboard(datasets, models, folds)
    selection.save_best_model(
        leaderboard,
        fitted,
        FeatureState.load(spark, f"{root}/features/state"),
        f"{root}/leaderboard",
    )
    return leaderboard, datasets


def _fit_and_predict(
    spark: SparkSession, data_dir: str, fit: selection.FitFn
) -> DataFrame:
    datasets = prepare_datasets(spark, data_dir)
    return (
        fit(datasets.train)
        .predict(ensure_parallelism(datasets.rows))
        .select("ingest_seq", "split", "prix", "prix_predit")
    )
