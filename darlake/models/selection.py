"""Model selection: cross-validation, the leaderboard and feature importance."""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.errors import MissingInputError
from darlake.functions.numbers import seeded_hash
from darlake.models.forest_store import PriceEstimator
from darlake.models.preparation import Preparation
from darlake.models.regressors import (
    PriceModel,
    fit_boosted_trees,
    fit_forest,
    fit_lasso,
    fit_linear,
    fit_ridge,
)
from darlake.operators.evaluation import regression_metrics
from darlake.operators.features import MODEL_FEATURES, SEED, FeatureState
from darlake.operators.ordering import with_report_rank
from darlake.schema import Schema, to_ddl
from darlake.session import run_concurrently, create_local_dataframe
from darlake.sources import storage
from darlake.sources.reports import read_report, write_report

FitFn = Callable[[DataFrame], PriceModel]
ModelFitters = Mapping[str, FitFn]

TREE_MODELS: ModelFitters = {"boosted": fit_boosted_trees, "forest": fit_forest}
MODELS: ModelFitters = {
    **TREE_MODELS,
    "linear": fit_linear,
    "ridge": fit_ridge,
    "lasso": fit_lasso,
}

FOLDS = 5
# A model is flagged as overfitting when its train R² exceeds its test R² by more than this.
OVERFIT_GAP = 0.2
TOP_FEATURES = 5

# Decimal places for each leaderboard metric.
_METRIC_DECIMALS = {
    "r2_train": 4,
    "r2_test": 4,
    "mae": 0,
    "rmse": 0,
    "mape": 1,
    "cv_r2_mean": 4,
    "cv_r2_std": 4,
}
LEADERBOARD_SCHEMA: Schema = {
    "modele": "string",
    "rank_no": "int",
    **dict.fromkeys(_METRIC_DECIMALS, "double"),
    "overfit": "boolean",
}
_RESULTS_SCHEMA = {
    "best_model": "string",
    "features": "array<string>",
    "results": f"array<struct<{to_ddl(LEADERBOARD_SCHEMA)}>>",
}


def assign_fold(folds: int = FOLDS, seed: int = SEED) -> Column:
    """Assign each row a deterministic, 1-based fold number that is independent of the train/test split."""
    return (F.pmod(seeded_hash(F.col("ingest_seq"), seed, "fold"), folds) + 1).cast(
        "int"
    )


def predict_out_of_fold(
    train_df: DataFrame, fit_fn: FitFn, folds: int = FOLDS
) -> DataFrame:
    """Add each row's ``fold`` and ``prix_predit``, the prediction of a model fitted on the other folds."""

    def predict_fold(fold: int) -> DataFrame:
        model = fit_fn(train_df.filter(assign_fold(folds) != fold))
        return model.predict(
            train_df.withColumn("fold", assign_fold(folds)).filter(
                F.col("fold") == fold
            )
        )

    fold_dfs = run_concurrently(
        train_df.sparkSession,
        *(partial(predict_fold, fold) for fold in range(1, folds + 1)),
    )
    return reduce(DataFrame.unionByName, fold_dfs)


def score_folds(predictions_df: DataFrame) -> DataFrame:
    """Compute ``fold_r2`` for each fold, with the mean and population standard deviation across folds."""
    fold_metrics_df = regression_metrics(predictions_df, ["fold"], actual="prix")
    summary_df = fold_metrics_df.agg(
        F.collect_list(F.struct("fold", F.col("r2_score").alias("fold_r2"))).alias(
            "folds"
        ),
        F.avg("r2_score").alias("cv_r2_mean"),
        F.stddev_pop("r2_score").alias("cv_r2_std"),
    )
    return summary_df.select(F.inline("folds"), "cv_r2_mean", "cv_r2_std")


def score_splits(
    model: PriceModel, preparation: Preparation
) -> dict[str, float | None]:
    """Compute R² on both splits, and MAE, RMSE and MAPE on the test split."""
    metrics_df = regression_metrics(
        model.predict(preparation.rows), ["split"], actual="prix"
    )
    metrics_by_split = {row["split"]: row for row in metrics_df.collect()}
    train_metrics = metrics_by_split["train"]
    test_metrics = metrics_by_split["test"]
    error_metrics = {name: test_metrics[name] for name in ("mae", "rmse", "mape")}
    return {
        "r2_train": train_metrics["r2_score"],
        "r2_test": test_metrics["r2_score"],
        **error_metrics,
    }


def rank_models(metrics_df: DataFrame) -> DataFrame:
    """Round each model's metrics, flag overfitting, and rank by test R², breaking ties by name."""
    rounded_df = metrics_df.withColumns(
        {name: F.bround(name, decimals) for name, decimals in _METRIC_DECIMALS.items()}
    )
    is_overfit = F.coalesce(
        F.round(F.col("r2_train") - F.col("r2_test"), 4) > OVERFIT_GAP, F.lit(False)
    )
    ranked_df = with_report_rank(
        rounded_df.withColumn("overfit", is_overfit),
        [F.desc_nulls_last("r2_test"), "modele"],
    )
    return ranked_df.select(*LEADERBOARD_SCHEMA)


def build_leaderboard(
    preparation: Preparation, fitters: ModelFitters = MODELS, folds: int | None = FOLDS
) -> tuple[DataFrame, dict[str, PriceModel]]:
    """Fit all models on the same training set and folds, and return the leaderboard and fitted models.

    Pass ``folds=None`` to skip cross-validation, which accounts for most of the runtime.
    """
    spark = preparation.rows.sparkSession

    def fit_and_score(fit_fn: FitFn) -> tuple[PriceModel, dict]:
        model = fit_fn(preparation.train)
        return model, score_splits(model, preparation)

    def cross_validate(fit_fn: FitFn) -> dict:
        return (
            score_folds(predict_out_of_fold(preparation.train, fit_fn, folds))
            .first()
            .asDict()
            if folds
            else {}
        )

    def evaluate_model(name: str, fit_fn: FitFn) -> tuple[PriceModel, dict]:
        (model, split_metrics), cv_metrics = run_concurrently(
            spark, partial(fit_and_score, fit_fn), partial(cross_validate, fit_fn)
        )
        return model, {"modele": name, **split_metrics, **cv_metrics}

    models, metrics = zip(
        *run_concurrently(
            spark, *(partial(evaluate_model, *entry) for entry in fitters.items())
        )
    )
    return rank_models(
        create_local_dataframe(spark, metrics, LEADERBOARD_SCHEMA)
    ), dict(zip(fitters, models))


def save_best_model(
    leaderboard_df: DataFrame,
    models: Mapping[str, PriceModel],
    state: FeatureState,
    folder: str,
) -> None:
    """Save the top-ranked model and its feature state. The JSON report that names it is written last."""
    spark = leaderboard_df.sparkSession
    results = [row.asDict() for row in leaderboard_df.orderBy("rank_no").collect()]
    best_name = results[0]["modele"]
    models[best_name].save(spark, f"{folder}/{best_name}")
    state.save(spark, f"{folder}/state")
    report = {"best_model": best_name, "features": MODEL_FEATURES, "results": results}
    write_report(spark, report, _RESULTS_SCHEMA, f"{folder}/report")


def load_best_model(spark: SparkSession, folder: str) -> tuple[str, PriceEstimator]:
    """Load the model name and estimator written by ``save_best_model``."""
    if not storage.exists(spark, f"{folder}/report"):
        raise MissingInputError(f"There is no leaderboard in {folder}.")
    best_name = read_report(spark, f"{folder}/report", _RESULTS_SCHEMA)["best_model"]
    return best_name, PriceEstimator(
        PriceModel.load(spark, f"{folder}/{best_name}"),
        FeatureState.load(spark, f"{folder}/state"),
    )


def feature_importance(
    preparation: Preparation, fitters: ModelFitters = TREE_MODELS
) -> DataFrame:
    """Rank features by their importance in the tree model with the best test score."""
    leaderboard_df, models = build_leaderboard(preparation, fitters, folds=None)
    best_name = leaderboard_df.filter(F.col("rank_no") == 1).first()["modele"]
    importances_df = create_local_dataframe(
        leaderboard_df.sparkSession,
        (
            {"feature": name, "modele": best_name, "importance": value}
            for name, value in models[best_name].importances().items()
        ),
        {"feature": "string", "modele": "string", "importance": "double"},
    )
    ranked_df = with_report_rank(importances_df, [F.desc("importance"), "feature"])
    return ranked_df.withColumn("is_top5", F.col("rank_no") <= TOP_FEATURES)
