"""Score document quality with an additive model trained on labelled documents."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from darlake.llm.additive_model import AdditiveModel, BoostingConfig, fit
from darlake.llm.batches import to_list_array, make_text_udf
from darlake.llm.corpus import with_join_key
from darlake.llm.quality_features import FEATURES, extract_features
from darlake.operators.ordering import sample_rows

MAX_TRAINING_ROWS = 50_000
QUALITY_THRESHOLD = 0.7

_BATCH_BYTES = 512 << 10


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    training_rows: int = MAX_TRAINING_ROWS,
    config: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a quality model on ``labels`` (doc_id, quality 0 or 1), using only text features.

    At most ``training_rows`` labelled documents are sampled by a hash of their id. This limits both the
    labels that are broadcast and the feature rows that are collected to the driver.

    Labels with a null id, a null quality or no matching document are ignored, and multiple labels for
    one id are averaged. With no labelled documents, the model scores every text 0.5.
    """
    mean_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    labelled = with_join_key(docs).join(
        F.broadcast(sample_rows(mean_labels, "doc_id", training_rows, seed=0)), "doc_id"
    )

    def extract_feature_vectors(texts: pa.Array) -> pa.Array:
        return to_list_array(
            extract_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
        )

    features_udf = make_text_udf(
        lambda: extract_feature_vectors, "array<double>", _BATCH_BYTES
    )
    examples = labelled.select(
        F.xxhash64("key").alias("draw"), "label", features_udf("text").alias("features")
    )
    sample = examples.orderBy("draw").limit(training_rows).toArrow()
    feature_matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit(feature_matrix, sample["label"].to_numpy(), config)


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return doc_id and ``score``, the probability that the full text is of good quality, for each row.

    Null texts are scored as empty. Every row is scored regardless of its id, and identical texts get
    the same score. Empty input returns no rows, and other columns are ignored.
    """
    return with_join_key(docs).select(
        "doc_id", _make_scoring_udf(model)("text").alias("score")
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, min_score: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``min_score``, preserving all columns."""
    return (
        with_join_key(docs)
        .filter(_make_scoring_udf(model)("text") >= min_score)
        .select("row.*")
    )


def _make_scoring_udf(model: AdditiveModel) -> Callable[[str], Column]:
    return make_text_udf(
        lambda: lambda texts: pa.array(model.predict(extract_features(texts))),
        "double",
        _BATCH_BYTES,
    )
