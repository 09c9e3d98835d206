"""Model evaluation from actual (``prix_reel``) and predicted (``prix_predit``) prices and the training log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darlake.functions.numbers import nan_to_null, percent, round_half_even
from darlake.functions.statistics import is_non_constant
from darlake.operators.distributions import bin_number, histogram, series_stats
from darlake.operators.ordering import keep_first, with_row_number
from darlake.schema import Schema

# Quality targets for a price model: R-squared, and mean absolute error in dirhams.
TARGET_R2 = 0.85
TARGET_MAE = 150_000

RESIDUAL_BINS = 15
SAMPLED_PREDICTIONS = 500

EPOCH_LOG_TYPE = "array<struct<epoch:int, n_trees:int, accuracy:double, loss:double>>"
RUN_REPORT_SCHEMA: Schema = {
    "run_id": "bigint",
    **dict.fromkeys(("status", "modele", "mode_entrainement"), "string"),
    **dict.fromkeys(("r2_score", "mae", "rmse"), "double"),
    "n_epochs": "int",
    "epoch_log": EPOCH_LOG_TYPE,
    "nb_predictions": "bigint",
}


def residual(actual: str = "prix_reel") -> Column:
    """Return the actual minus the predicted price, which is positive when the model underpredicts."""
    return F.col(actual) - F.col("prix_predit")


def regression_metrics(
    scored: DataFrame, by: Sequence[str], actual: str = "prix_reel"
) -> DataFrame:
    """Compute R-squared, MAE, RMSE and MAPE per group. R-squared is null if actual prices are constant."""
    error = residual(actual)
    mse = F.avg(error * error)
    return scored.groupBy(*by).agg(
        F.count("*").alias("nb_rows"),
        F.when(
            is_non_constant(F.col(actual)), 1 - F.try_divide(mse, F.var_pop(actual))
        ).alias("r2_score"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(mse).alias("rmse"),
        F.avg(percent(F.abs(error), F.abs(actual))).alias("mape"),
    )


def prediction_errors(predictions: DataFrame) -> DataFrame:
    """Return each prediction rounded to whole dirhams, with its signed error and percentage error."""
    return predictions.select(
        "prediction_id",
        "run_id",
        "prix_reel",
        F.rint("prix_predit").alias("prix_predit"),
        *(error.alias(name) for name, error in _rounded_errors("prix_reel").items()),
    )


def with_residuals(scored: DataFrame, is_test: Column) -> DataFrame:
    """Add errors, the residual bin and residual statistics to ``is_test`` rows. Pass a materialized DataFrame."""
    error = residual("prix")
    stats = scored.filter(is_test).agg(*series_stats(error)).first()
    low, high, mean, stddev = (F.lit(stat).cast("double") for stat in stats)
    bin_no = bin_number(error, low, high, F.lit(RESIDUAL_BINS))
    residual_columns = _rounded_errors("prix") | {
        "bin_no": bin_no,
        "residual_mean": mean,
        "residual_std": stddev,
    }
    return scored.withColumns(
        {name: F.when(is_test, value) for name, value in residual_columns.items()}
    )


def residual_summary(
    scored: DataFrame, by: str, actual: str = "prix_reel"
) -> DataFrame:
    """Compute a histogram of residuals per group, with their mean (bias) and sample standard deviation."""
    series = scored.select(
        by, residual(actual).alias("value"), F.lit(RESIDUAL_BINS).alias("bins")
    )
    return histogram(series, [by]).withColumnsRenamed(
        {"series_mean": "residual_mean", "series_std": "residual_std"}
    )


def compute_quality_trend(model_metrics: DataFrame) -> DataFrame:
    """Compare each run with the quality targets and with the previous run of the same model.

    Runs are skewed toward one model, so they are numbered in parallel and self-joined to their
    predecessors; ``lag`` would sort all of that model's runs in one task.
    """
    scores = (nan_to_null(F.col(name)).alias(name) for name in ("r2_score", "mae"))
    runs = model_metrics.select("run_id", "modele", "run_at", *scores)
    ranked = with_row_number(runs, ["modele", "run_at", "run_id"], "place")
    previous = ranked.select(
        "modele",
        (F.col("place") + 1).alias("place"),
        F.col("r2_score").alias("previous_r2"),
    )
    checks = {
        "r2_dropped": F.col("r2_score") < F.col("previous_r2"),
        "meets_r2": F.col("r2_score") > TARGET_R2,
        "meets_mae": F.col("mae") < TARGET_MAE,
    }
    return ranked.join(previous, ["modele", "place"], "left").select(
        *runs.columns,
        "previous_r2",
        *(
            F.coalesce(check, F.lit(False)).alias(name)
            for name, check in checks.items()
        ),
    )


def build_run_reports(
    model_metrics: DataFrame, model_epochs: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Build one ``RUN_REPORT_SCHEMA`` row per logged run. Runs with epochs but no final metrics are marked failed."""
    latest_epochs = keep_first(model_epochs, ["run_id", "epoch"], [F.desc("epoch_id")])
    entry = F.struct(
        "epoch",
        "n_trees",
        F.bround(nan_to_null(F.col("accuracy")), 4).alias("accuracy"),
        F.bround(nan_to_null(F.col("loss")), 2).alias("loss"),
    )
    epoch_logs = latest_epochs.groupBy("run_id").agg(
        F.sort_array(F.collect_list(entry)).alias("epoch_log")
    )
    finished = model_metrics.withColumn("status", F.lit("SUCCESS"))
    runs = finished.join(epoch_logs, "run_id", "full").join(
        predictions.groupBy("run_id").count(), "run_id", "left"
    )
    epoch_log = F.coalesce("epoch_log", F.array())
    return runs.withColumns(
        {
            "status": F.coalesce("status", F.lit("FAILED")),
            **{name: nan_to_null(F.col(name)) for name in ("r2_score", "mae", "rmse")},
            "n_epochs": F.size(epoch_log),
            "epoch_log": epoch_log,
            "nb_predictions": F.zeroifnull("count"),
        }
    ).select(*RUN_REPORT_SCHEMA)


def compute_control_totals(
    model_metrics: DataFrame, model_epochs: DataFrame, predictions: DataFrame
) -> DataFrame:
    """Compute control totals for each run in any tracking table, to reconcile two copies of the log."""
    epoch_counts = model_epochs.groupBy("run_id").agg(F.count("*").alias("epoch_rows"))
    prediction_totals = predictions.groupBy("run_id").agg(
        F.count("*").alias("prediction_rows"),
        F.count_distinct("ville").alias("nb_villes"),
        F.sum("prix_predit").alias("prix_predit_total"),
    )
    runs = model_metrics.select(
        "run_id", "modele", nan_to_null(F.col("r2_score")).alias("r2_score")
    )
    totals = runs.join(epoch_counts, "run_id", "full").join(
        prediction_totals, "run_id", "full"
    )
    return totals.fillna(0, ["epoch_rows", "prediction_rows", "nb_villes"])


def _rounded_errors(actual: str) -> dict[str, Column]:
    error = residual(actual)
    return {
        "erreur": F.rint(error),
        "erreur_pct": round_half_even(percent(error, F.col(actual)), 1),
    }
