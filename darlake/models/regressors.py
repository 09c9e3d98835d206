"""Price regressors, built on MLlib except for large tree models. Each ``fit_*`` takes persisted, prepared data."""

import math
import threading
from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
    RegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.models.binned_boosting import BoostedTrees, boost_trees
from darlake.models.binned_forest import BinnedForest, grow_trees
from darlake.operators.features import MODEL_FEATURES, SEED
from darlake.session import MAX_CONCURRENT_JOBS, run_concurrently, materialize
from darlake.sources import storage

try:
    from xgboost.spark import SparkXGBRegressor, SparkXGBRegressorModel
except ImportError:
    SparkXGBRegressor = SparkXGBRegressorModel = None

_MODEL_CLASSES = {
    model_class.__name__: model_class
    for model_class in (
        LinearRegressionModel,
        RandomForestRegressionModel,
        GBTRegressionModel,
        SparkXGBRegressorModel,
    )
    if model_class
}
_BINNED_CLASSES = {
    model_class.__name__: model_class for model_class in (BinnedForest, BoostedTrees)
}

# A forest is an ensemble of sub-forests fitted concurrently. MLlib cannot add trees to a fitted forest,
# and training time grows superlinearly as a single fit tracks the nodes of more trees.
TREES_PER_MEMBER = 10
FOREST_DEPTH = 10
# MLlib scans every row for each tree and level, which is slow above these row counts.
MLLIB_FOREST_ROWS = 250_000
MLLIB_BOOSTING_ROWS = 250_000
# Use enough bins per feature to separate the encoded values of the larger cities.
_TREE_SETTINGS = {"maxBins": 128, "weightCol": "weight"}

_VANISHING_PENALTY = 1e-11

# MLlib seeds its sampling per partition, so partitioning must depend only on the data, not on the core count.
_ROWS_PER_TASK = 100_000
# A forest task shuffles one histogram per active node regardless of row count, so its partitions are larger by this factor.
_FOREST_TASK_FACTOR = 10

# MLlib caches a copy of the data for each running fit. To keep those copies in memory, large forests are trained
# one at a time, each with only enough concurrent member fits to give every core this many tasks.
_TASKS_PER_CORE = 2
_FOREST_TURN = threading.Lock()

# Adjacent rows in this sort order follow similar paths through a tree, which improves CPU cache locality.
_ALIKE_TOGETHER = tuple(
    dict.fromkeys(("type_bien_enc", "surface_m2", "ville_enc", *MODEL_FEATURES))
)


@dataclass(frozen=True)
class PriceModel:
    """An equally weighted ensemble that averages its members' predictions. Only forests have multiple members."""

    members: Sequence[RegressionModel | BinnedForest]

    @classmethod
    def load(cls, spark: SparkSession, *folders: str) -> "PriceModel":
        """Load all members that ``save`` wrote to these folders into one ensemble."""
        readers = [
            partial(_load_member, spark, name.partition("-")[2], f"{folder}/{name}")
            for folder in folders
            for name in storage.list_dir(spark, folder)
        ]
        return cls(run_concurrently(spark, *readers))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save each member in its native format, named by its index and class."""
        writers = (
            partial(
                _save_member,
                spark,
                member,
                f"{folder}/{index:04d}-{type(member).__name__}",
            )
            for index, member in enumerate(self.members)
        )
        run_concurrently(spark, *writers)

    def with_votes(self, prepared_df: DataFrame) -> DataFrame:
        """Add ``votes``, an array with one prediction per member, to a batch or streaming DataFrame.

        For forests, batch input is first sorted within partitions for speed. Spark optimizes that sort
        away if a join or another sort follows, so materialize the result before either.
        """
        if (
            type(self.members[0]) in (RandomForestRegressionModel, BinnedForest)
            and not prepared_df.isStreaming
        ):
            prepared_df = prepared_df.sortWithinPartitions(*_ALIKE_TOGETHER)
        prediction_cols = [f"_vote_{index}" for index in range(len(self.members))]
        binned_exprs = {
            name: member.vote()
            for member, name in zip(self.members, prediction_cols)
            if isinstance(member, BinnedForest)
        }
        scored_df = _assemble_features(prepared_df.withColumns(binned_exprs))
        for member, name in zip(self.members, prediction_cols):
            if name not in binned_exprs:
                scored_df = member.transform(scored_df).withColumnRenamed(
                    member.getPredictionCol(), name
                )
        return scored_df.select(
            *prepared_df.columns, F.array(*prediction_cols).alias("votes")
        )

    def predict(self, prepared_df: DataFrame) -> DataFrame:
        """Add the predicted price as ``prix_predit``."""
        return (
            self.with_votes(prepared_df)
            .withColumn("prix_predit", mean_prediction(F.col("votes")))
            .drop("votes")
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's importance, as its share of the squared error reduction across tree splits."""
        total = np.sum([_get_importances(member) for member in self.members], axis=0)
        return dict(zip(MODEL_FEATURES, (total / (total.sum() or 1)).tolist()))


def mean_prediction(predictions: Column) -> Column:
    """Return the mean of an array of predictions."""
    return accumulate_predictions(F.lit(0.0), predictions) / F.size(predictions)


def accumulate_predictions(total: Column, predictions: Column) -> Column:
    """Add an array of predictions to a running total, in array order."""
    return F.aggregate(predictions, total, lambda acc, x: acc + x)


def fit_linear(train: DataFrame) -> PriceModel:
    """Fit an ordinary least squares regression.

    The amenity score is collinear with the flags it sums, so the coefficients are not unique. A negligible
    L2 penalty selects the minimum-norm solution without affecting the predictions.
    """
    return fit_ridge(train, penalty=0.0)


def fit_ridge(train: DataFrame, penalty: float = 1.0) -> PriceModel:
    """Minimize the sum of squared errors plus ``penalty`` times the sum of squared coefficients."""
    row_count, label_stddev = train.agg(F.count("*"), F.stddev_pop("prix")).first()
    # MLlib averages the errors and divides the penalty by the label's standard deviation.
    return _fit_least_squares(
        train, regParam=max(penalty / row_count, _VANISHING_PENALTY) * label_stddev
    )


def fit_lasso(train: DataFrame, penalty: float = 100.0) -> PriceModel:
    """Minimize half the mean squared error plus ``penalty`` times the sum of absolute coefficients."""
    return _fit_least_squares(train, regParam=penalty, elasticNetParam=1.0)


def fit_forest(
    train: DataFrame,
    trees: int = 200,
    depth: int = FOREST_DEPTH,
    seed: int = SEED,
    mllib_rows: int = MLLIB_FOREST_ROWS,
) -> PriceModel:
    """Fit a random forest that considers every feature at every split.

    Rows are bootstrapped independently for each tree. With up to ``mllib_rows`` rows, the members are
    MLlib models with consecutive seeds. Small datasets are sampled in ingestion order and large ones
    in feature order, which is faster to fit. Above ``mllib_rows``, the members are ``BinnedForest``
    models with the same depth, bins and split criterion but different bootstrap samples.
    """
    if trees % TREES_PER_MEMBER:
        raise ValueError(
            f"The number of trees must be a multiple of {TREES_PER_MEMBER}."
        )
    spark = train.sparkSession
    row_count = train.count()
    if row_count > mllib_rows:
        fitted_trees = grow_trees(
            train, trees, depth, _TREE_SETTINGS["maxBins"], seed, _ALIKE_TOGETHER
        )
        return PriceModel(
            [
                BinnedForest(fitted_trees[i : i + TREES_PER_MEMBER])
                for i in range(0, trees, TREES_PER_MEMBER)
            ]
        )
    num_partitions = _num_tasks(row_count, _ROWS_PER_TASK * _FOREST_TASK_FACTOR)
    sort_prefix = _ALIKE_TOGETHER if row_count > _ROWS_PER_TASK else ()
    points_df = _checkpoint_ordered(
        train.withColumns({"label": F.col("prix"), "weight": F.lit(1.0)}),
        num_partitions,
        ["ingest_seq"],
        sort_prefix,
    )

    def fit_member(member_seed: int) -> RegressionModel:
        return RandomForestRegressor(
            numTrees=TREES_PER_MEMBER,
            maxDepth=depth,
            featureSubsetStrategy="all",
            seed=member_seed,
            **_TREE_SETTINGS,
        ).fit(points_df)

    fit_tasks = (
        partial(fit_member, seed + index) for index in range(trees // TREES_PER_MEMBER)
    )
    concurrency = min(
        MAX_CONCURRENT_JOBS,
        math.ceil(
            _TASKS_PER_CORE * spark.sparkContext.defaultParallelism / num_partitions
        ),
    )
    with _FOREST_TURN if row_count > _ROWS_PER_TASK else nullcontext():
        return PriceModel(run_concurrently(spark, *fit_tasks, at_once=concurrency))


def fit_boosted_trees(
    train: DataFrame,
    rounds: int = 200,
    depth: int = 4,
    rate: float = 0.1,
    seed: int = SEED,
    mllib_rows: int = MLLIB_BOOSTING_ROWS,
) -> PriceModel:
    """Fit gradient-boosted trees with squared error loss.

    Uses MLlib for up to ``mllib_rows`` rows. Larger inputs use ``BoostedTrees``, which follows the same algorithm.
    """
    if train.count() > mllib_rows:
        fitted_trees = boost_trees(
            train, rounds, depth, rate, _TREE_SETTINGS["maxBins"], seed, _ALIKE_TOGETHER
        )
        return PriceModel([BoostedTrees(fitted_trees)])
    regressor = GBTRegressor(
        maxIter=rounds, maxDepth=depth, stepSize=rate, seed=seed, **_TREE_SETTINGS
    )
    return PriceModel([regressor.fit(_aggregate_weighted_points(train))])


def fit_regularized_boosting(
    train: DataFrame,
    rounds: int = 200,
    depth: int = 4,
    rate: float = 0.1,
    seed: int = SEED,
) -> PriceModel:
    """Fit regularized second-order gradient boosting. Requires the optional ``xgboost`` package."""
    if SparkXGBRegressor is None:
        raise ImportError(
            "Regularised boosting needs the xgboost package on every node."
        )
    points_df = _aggregate_weighted_points(train)
    num_workers = min(
        points_df.rdd.getNumPartitions(),
        train.sparkSession.sparkContext.defaultParallelism,
    )
    params = {
        "n_estimators": rounds,
        "max_depth": depth,
        "learning_rate": rate,
        "random_state": seed,
    }
    return PriceModel(
        [
            SparkXGBRegressor(
                weight_col="weight", num_workers=num_workers, **params
            ).fit(points_df)
        ]
    )


def _load_member(
    spark: SparkSession, kind: str, path: str
) -> RegressionModel | BinnedForest:
    return (
        _BINNED_CLASSES[kind].load(spark, path)
        if kind in _BINNED_CLASSES
        else _MODEL_CLASSES[kind].load(path)
    )


def _save_member(
    spark: SparkSession, member: RegressionModel | BinnedForest, path: str
) -> None:
    if isinstance(member, BinnedForest):
        member.save(spark, path)
    else:
        member.write().overwrite().save(path)


def _get_importances(member: RegressionModel | BinnedForest) -> np.ndarray:
    return (
        member.importances()
        if isinstance(member, BinnedForest)
        else member.featureImportances.toArray()
    )


def _fit_least_squares(train: DataFrame, **penalty: float) -> PriceModel:
    """Fit a linear model by building the normal equations in one pass. Any iterations run on that small matrix."""
    params = {
        "labelCol": "prix",
        "solver": "normal",
        "standardization": False,
        "maxIter": 10_000,
        "tol": 1e-12,
    }
    return PriceModel(
        [LinearRegression(**params, **penalty).fit(_assemble_features(train))]
    )


def _aggregate_weighted_points(train: DataFrame) -> DataFrame:
    """Aggregate to one row per feature vector, with the mean price as ``label`` and the count as ``weight``.

    Boosting makes hundreds of passes without subsampling, and every split reduces the squared error
    by the same amount on these weighted points as on the much larger set of listings.
    """
    grouped_df = train.groupBy(*MODEL_FEATURES).agg(
        F.avg("prix").alias("label"), F.count("*").alias("weight")
    )
    points_df = materialize(grouped_df)
    return _checkpoint_ordered(
        points_df, _num_tasks(points_df.count(), _ROWS_PER_TASK), MODEL_FEATURES
    )


def _num_tasks(rows: int, rows_per_task: int) -> int:
    return max(1, math.ceil(rows / rows_per_task))


def _checkpoint_ordered(
    df: DataFrame,
    num_partitions: int,
    keys: Sequence[str],
    sort_prefix: Sequence[str] = (),
) -> DataFrame:
    """Checkpoint persisted points in a deterministic order, so input layout and executor loss cannot affect the model."""
    sort_cols = dict.fromkeys((*sort_prefix, *keys, *MODEL_FEATURES, "label"))
    sorted_df = df.repartition(num_partitions, *keys).sortWithinPartitions(*sort_cols)
    return materialize(
        _assemble_features(sorted_df).select("features", "label", "weight")
    )


def _assemble_features(prepared_df: DataFrame) -> DataFrame:
    return VectorAssembler(
        inputCols=list(MODEL_FEATURES), outputCol="features"
    ).transform(prepared_df)
