"""The production random forest: fully trained once, then extended incrementally on unseen listings.

Under the store's root, ``runs/run-N`` holds the artifacts of run N: its train/test splits, trees, training
URLs and report. ``tracking`` holds the tracking tables. Saved trees are immutable.
"""

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.errors import MissingInputError, TooFewRowsError
from darlake.models.preparation import FUNNEL_STEPS_TYPE, Preparation, prepare
from darlake.models.regressors import (
    TREES_PER_MEMBER,
    PriceModel,
    accumulate_predictions,
    fit_forest,
)
from darlake.operators.evaluation import SAMPLED_PREDICTIONS, regression_metrics
from darlake.operators.features import (
    MODEL_FEATURES,
    SEED,
    FeatureState,
    derive_features,
)
from darlake.operators.joins import is_broadcastable, lookup_join
from darlake.operators.ordering import with_report_rank, sample_rows
from darlake.schema import TABLE_SCHEMAS, Schema
from darlake.session import run_concurrently, create_local_dataframe, materialize, stage
from darlake.sources.commits import CommitLog, CommitScope
from darlake.sources.reports import read_report, read_reports, write_report
from darlake.sources.tables import read_parquet_dirs
from darlake.sources.tracking import append_run, ensure_tracking_tables

logger = logging.getLogger(__name__)

# Each epoch adds one sub-forest to the ensemble.
EPOCHS = 10
TREES_PER_RUN = EPOCHS * TREES_PER_MEMBER
DEPTH = 12
# Load the trees of at most this many runs at a time, so memory use stays bounded as the forest grows.
RUNS_PER_PASS = 2

# Columns required for training.
_FITTED = ("ingest_seq", "url", "prix", *MODEL_FEATURES)

MODEL_NAME = "forest"
FULL_RUN = "COMPLET"
INCREMENTAL_RUN = "INCRÉMENTAL"

TRAINING_REPORT: Schema = {
    "run_id": "bigint",
    "run_at": "timestamp_ntz",
    "duration_s": "double",
    "run_mode": "string",
    "status": "string",
    "reason": "string",
    "trained": "boolean",
    **dict.fromkeys(("first_batch", "last_batch"), "timestamp_ntz"),
    **dict.fromkeys(("input_rows", "train_rows", "test_rows", "fitted_rows"), "bigint"),
    "steps": FUNNEL_STEPS_TYPE,
    "n_trees": "int",
    **dict.fromkeys(("r2_score", "rmse", "mae"), "double"),
    "epoch_log": "array<struct<epoch:int, n_trees:int, accuracy:double, loss:double, mae:double>>",
}


@dataclass(frozen=True)
class SavedForest:
    """A forest stored as one folder per run. Predictions use all trees, loaded a few runs at a time."""

    folders: Sequence[str]

    def tally(self, prepared_df: DataFrame) -> tuple[DataFrame, int]:
        """Sum predictions into ``vote_sum`` and count the members. Checkpointing releases each pass's trees."""
        summed_df = prepared_df.withColumn("vote_sum", F.lit(0.0))
        num_members = 0
        for offset in range(0, len(self.folders), RUNS_PER_PASS):
            summed_df = materialize(summed_df) if offset else summed_df
            model = PriceModel.load(
                prepared_df.sparkSession, *self.folders[offset : offset + RUNS_PER_PASS]
            )
            total = accumulate_predictions(F.col("vote_sum"), F.col("votes"))
            summed_df = (
                model.with_votes(summed_df).withColumn("vote_sum", total).drop("votes")
            )
            num_members += len(model.members)
        return summed_df, num_members

    def predict(self, prepared_df: DataFrame) -> DataFrame:
        """Add the mean prediction of all trees as ``prix_predit``."""
        summed_df, num_members = self.tally(prepared_df)
        return summed_df.withColumn(
            "prix_predit", F.col("vote_sum") / num_members
        ).drop("vote_sum")


@dataclass(frozen=True)
class PriceEstimator:
    """A model and the feature state it was trained with."""

    model: PriceModel | SavedForest
    state: FeatureState

    def score(self, listings: DataFrame) -> DataFrame:
        """Predict ``prix_predit`` for every listing, including those with missing values.

        ``known_city`` indicates whether the listing's city was seen during training.
        """
        features_df = derive_features(listings).withColumn(
            "has_city", F.col("ville").isNotNull()
        )
        in_vocabulary = F.col("ville_enc") < self.state.encoder.sizes["ville"]
        scored_df = self.model.predict(self.state.transform(features_df))
        return scored_df.withColumn(
            "known_city", F.col("has_city") & in_vocabulary
        ).drop("has_city")


def learning_curve(
    predictions_df: DataFrame, num_prior_members: int, epochs: int
) -> DataFrame:
    """Compute test R² (``accuracy``), RMSE (``loss``) and MAE after each epoch from one scoring pass.

    ``vote_sum`` must hold the sum of the prior members' predictions, and ``votes`` one prediction per new member.
    """
    num_members = F.col("epoch") + num_prior_members
    per_epoch_df = predictions_df.withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs)))
    ).withColumn(
        "prix_predit",
        accumulate_predictions(F.col("vote_sum"), F.slice("votes", 1, "epoch"))
        / num_members,
    )
    return regression_metrics(per_epoch_df, ["epoch"], actual="prix").select(
        "epoch",
        (num_members * TREES_PER_MEMBER).alias("n_trees"),
        F.col("r2_score").alias("accuracy"),
        F.col("rmse").alias("loss"),
        "mae",
    )


def _exclude_seen_urls(rows: DataFrame, seen_df: DataFrame) -> DataFrame:
    """Anti-join on URL. URLs share a prefix and are slow to sort, so their hash is the first join key."""
    rows, seen_df = (
        df.withColumn("url_hash", F.xxhash64("url")) for df in (rows, seen_df)
    )
    return lookup_join(rows, seen_df, ["url_hash", "url"], "left_anti").drop("url_hash")


class ForestStore:
    """Trains, saves and loads the forest under ``root``. ``depth`` is the maximum depth of new trees."""

    def __init__(
        self, spark: SparkSession, root: str, epochs: int = EPOCHS, depth: int = DEPTH
    ) -> None:
        self._spark = spark
        self._root = root
        self._epochs = epochs
        self._depth = depth
        self._log = CommitLog(spark, root)
        self.tracking_folder = f"{root}/tracking"

    def load(self) -> PriceEstimator:
        """Load the current forest with the feature state of its latest full run."""
        run_ids = self._log.read().live()
        if not run_ids:
            raise MissingInputError(f"There is no trained model in {self._root}.")
        return PriceEstimator(self._trees(run_ids), self._state(run_ids))

    def reports(self) -> DataFrame:
        """Return the ``TRAINING_REPORT`` of every committed run, including skipped runs."""
        folders = [
            self._folder(run_id, "report")
            for run_id in range(1, self._log.read().next_number())
        ]
        return read_reports(self._spark, folders, TRAINING_REPORT)

    def train(
        self,
        features_df: DataFrame,
        incremental: bool = False,
        key: str = "",
        stored: bool = False,
    ) -> dict:
        """Train on the output of ``engineer_features`` and return the run's report.

        An incremental run keeps the saved trees and feature state, and adds trees fitted only on
        unseen URLs. It falls back to full training if there is no saved forest. A run with too few
        rows or no new URLs is reported as skipped. Reusing an idempotency ``key`` returns the existing report.

        The input is read several times, so it is staged first unless ``stored`` marks it as already persisted.
        """
        history = self._log.read()
        if (run_id := history.number_of(key)) is not None:
            return read_report(
                self._spark, self._folder(run_id, "report"), TRAINING_REPORT
            )
        start_time = time.monotonic()
        run_id = history.next_number()
        prior_run_ids = history.live() if incremental else []
        ensure_tracking_tables(self._spark, self.tracking_folder)

        input_df = (
            features_df if stored else stage(features_df, self._folder(run_id, "input"))
        )
        input_stats_df = input_df.agg(
            F.min("batch_at").alias("first_batch"),
            F.max("batch_at").alias("last_batch"),
            F.count("*").alias("input_rows"),
        )
        report = {
            "run_id": run_id,
            "run_at": datetime.now(UTC).replace(tzinfo=None),
            "run_mode": INCREMENTAL_RUN if prior_run_ids else FULL_RUN,
            **input_stats_df.first().asDict(),
        }
        try:
            report |= {
                "status": "SUCCESS",
                "trained": True,
                **self._grow(input_df, prior_run_ids, report),
            }
            scope = CommitScope.CHANGES if prior_run_ids else CommitScope.FULL
        except TooFewRowsError as exc:
            logger.warning("Training run %d is skipped. %s", run_id, exc)
            report |= {"status": "SKIPPED", "trained": False, "reason": str(exc)}
            report |= {"fitted_rows": 0, "n_trees": self._saved_trees(history.live())}
            scope = CommitScope.NOTHING
        report["duration_s"] = time.monotonic() - start_time
        write_report(
            self._spark, report, TRAINING_REPORT, self._folder(run_id, "report")
        )
        self._log.commit(run_id, scope, key)
        return dict.fromkeys(TRAINING_REPORT) | report

    def _grow(self, rows: DataFrame, prior_run_ids: list[int], header: dict) -> dict:
        """Fit, evaluate and save this run's trees, and return the metrics for its report."""
        spark, run_id = self._spark, header["run_id"]
        state = self._state(prior_run_ids) if prior_run_ids else None
        preparation = prepare(rows, self._folder(run_id, "features"), state)
        unseen_df = preparation.train
        if prior_run_ids:
            seen_df = read_parquet_dirs(
                spark,
                {"url": "string"},
                *(self._folder(prior_id, "urls") for prior_id in prior_run_ids),
            )
            if is_broadcastable(candidate_urls_df := unseen_df.select("url")):
                seen_df = materialize(
                    seen_df.join(F.broadcast(candidate_urls_df), "url", "left_semi")
                )
            unseen_df = stage(
                _exclude_seen_urls(unseen_df.select(*_FITTED), seen_df),
                self._folder(run_id, "unseen"),
            )
        if not (fitted_rows := unseen_df.count()):
            raise TooFewRowsError("Every listing has been trained on before.")

        prior_forest = self._trees(prior_run_ids)
        seed = SEED + self._epochs * len(prior_run_ids)
        new_forest = fit_forest(
            unseen_df, self._epochs * TREES_PER_MEMBER, self._depth, seed
        )
        metrics, *_ = run_concurrently(
            spark,
            partial(
                self._evaluate,
                prior_forest,
                new_forest,
                preparation,
                {**header, "lignes_entrainement": fitted_rows},
            ),
            partial(new_forest.save, spark, self._folder(run_id, "trees")),
            partial(
                unseen_df.select("url").distinct().write.parquet,
                self._folder(run_id, "urls"),
                "overwrite",
            ),
        )
        counts = {
            "train_rows": preparation.train_rows,
            "test_rows": preparation.test_rows,
            "fitted_rows": fitted_rows,
        }
        return {"steps": preparation.steps, **counts, **metrics}

    def _evaluate(
        self,
        prior_forest: SavedForest,
        new_forest: PriceModel,
        preparation: Preparation,
        header: dict,
    ) -> dict:
        """Score the test set, append to the three tracking tables and return the metrics."""
        run_id = header["run_id"]
        summed_df, num_prior_members = prior_forest.tally(preparation.test)
        predictions_df = materialize(
            new_forest.with_votes(
                materialize(summed_df) if num_prior_members else summed_df
            )
        )
        curve_df = learning_curve(predictions_df, num_prior_members, self._epochs)
        epoch_log = [row.asDict() for row in sorted(curve_df.collect())]
        last = epoch_log[-1]
        metrics = {
            "n_trees": last["n_trees"],
            "r2_score": last["accuracy"],
            "rmse": last["loss"],
            "mae": last["mae"],
        }

        def make_append_task(table: str, records: list[dict]) -> Callable[[], None]:
            metadata = {
                **header,
                "modele": MODEL_NAME,
                "mode_entrainement": header["run_mode"],
            }
            df = create_local_dataframe(
                self._spark,
                (metadata | record for record in records),
                TABLE_SCHEMAS[table],
            )
            return partial(append_run, df, self.tracking_folder, table, run_id)

        sample_df = with_report_rank(
            sample_rows(predictions_df, "ingest_seq", SAMPLED_PREDICTIONS, SEED),
            ["ingest_seq"],
        ).withColumns(
            {
                "prediction_id": F.col("rank_no").cast("bigint")
                + (run_id - 1) * SAMPLED_PREDICTIONS,
                "predicted_at": F.lit(header["run_at"].isoformat()),
                "surface_m2": F.col("square_metres"),
                "prix_reel": F.col("prix"),
                "prix_predit": accumulate_predictions(F.col("vote_sum"), F.col("votes"))
                / (num_prior_members + self._epochs),
            }
        )
        run_concurrently(
            self._spark,
            make_append_task("model_metrics", [metrics]),
            make_append_task(
                "model_epochs",
                [
                    {**entry, "epoch_id": (run_id << 16) + entry["epoch"]}
                    for entry in epoch_log
                ],
            ),
            partial(append_run, sample_df, self.tracking_folder, "predictions", run_id),
        )
        return {**metrics, "epoch_log": epoch_log}

    def _trees(self, run_ids: list[int]) -> SavedForest:
        return SavedForest([self._folder(run_id, "trees") for run_id in run_ids])

    def _state(self, run_ids: list[int]) -> FeatureState:
        return FeatureState.load(
            self._spark, self._folder(run_ids[0], "features/state")
        )

    def _saved_trees(self, run_ids: list[int]) -> int:
        return (
            read_report(
                self._spark, self._folder(run_ids[-1], "report"), TRAINING_REPORT
            )["n_trees"]
            if run_ids
            else 0
        )

    def _folder(self, run_id: int, artifact: str) -> str:
        return f"{self._root}/runs/run-{run_id:06d}/{artifact}"
