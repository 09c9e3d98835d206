"""Training data preparation: build and save the train/test splits, feature state and report."""

import math
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.errors import TooFewRowsError
from darlake.operators.features import (
    FEATURES,
    NUMERIC_COLUMNS,
    TEST_FRACTION,
    FeatureState,
    build_training_filters,
    split_exactly,
    is_trainable,
)
from darlake.operators.outliers import fit_fences
from darlake.operators.quality import (
    FUNNEL_STEP_SCHEMA,
    build_funnel_steps,
    surviving_counts,
)
from darlake.schema import Schema, to_ddl
from darlake.session import run_concurrently
from darlake.sources.reports import read_report, write_report
from darlake.sources.tables import read_parquet_dirs

MIN_ROWS = 10

PREPARED_SCHEMA: Schema = {
    "ingest_seq": "bigint",
    "url": "string",
    "split": "string",
    "prix": "double",
    **{name: "double" if name in NUMERIC_COLUMNS else "int" for name in FEATURES},
}
# Saved alongside the features to make logged predictions human-readable.
_DISPLAY_SCHEMA: Schema = {
    "ville": "string",
    "type_bien": "string",
    "square_metres": "double",
}

FUNNEL_STEPS_TYPE = f"array<struct<{to_ddl(FUNNEL_STEP_SCHEMA)}>>"
_REPORT_SCHEMA: Schema = {
    "steps": FUNNEL_STEPS_TYPE,
    "features": "array<string>",
    "train_rows": "bigint",
    "test_rows": "bigint",
}


@dataclass(frozen=True)
class Preparation:
    """The saved train/test splits and report of a preparation run."""

    rows: DataFrame
    steps: list[dict]
    features: list[str]
    train_rows: int
    test_rows: int

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Preparation":
        """Load the splits and report written by ``prepare``."""
        return cls(
            _read_splits(spark, folder),
            **read_report(spark, f"{folder}/report", _REPORT_SCHEMA),
        )

    @property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "test")


def prepare(
    features_df: DataFrame, folder: str, state: FeatureState | None = None
) -> Preparation:
    """Drop outliers, apply the feature state, split into train and test sets, and save under ``folder``.

    If ``state`` is omitted, it is fitted on the input and saved to ``folder/state``. Pass a persisted
    DataFrame, since it is read several times.

    Raises:
        TooFewRowsError: Fewer than ``MIN_ROWS`` complete rows remain.
    """
    spark = features_df.sparkSession
    outlier_bounds = state.fences if state else fit_fences(features_df)
    fitted_state, (input_count, remaining_counts), split_df = run_concurrently(
        spark,
        lambda: state or FeatureState.fit(features_df, outlier_bounds),
        partial(surviving_counts, features_df, build_training_filters(outlier_bounds)),
        partial(split_exactly, features_df.filter(is_trainable(outlier_bounds))),
    )
    valid_count = min(remaining_counts.values())
    steps = build_funnel_steps(
        input_count,
        remaining_counts
        | dict.fromkeys(("fill_gaps", "encode", "standardize", "split"), valid_count),
    )
    if valid_count < MIN_ROWS:
        raise TooFewRowsError(
            f"Only {valid_count} usable listings remain; at least {MIN_ROWS} are needed."
        )
    if empty_columns := [
        name for name in NUMERIC_COLUMNS if name not in fitted_state.medians
    ]:
        raise TooFewRowsError(
            f"No listing is complete, because none has a value for {', '.join(empty_columns)}."
        )

    test_count = math.ceil(valid_count * TEST_FRACTION)
    report = {
        "steps": steps,
        "features": list(FEATURES),
        "train_rows": valid_count - test_count,
        "test_rows": test_count,
    }
    prepared_df = fitted_state.transform(split_df).select(
        *PREPARED_SCHEMA, *_DISPLAY_SCHEMA
    )
    write_tasks = [
        partial(
            prepared_df.write.parquet,
            f"{folder}/sets",
            "overwrite",
            partitionBy="split",
        ),
        partial(write_report, spark, report, _REPORT_SCHEMA, f"{folder}/report"),
    ]
    if state is None:
        write_tasks.append(partial(fitted_state.save, spark, f"{folder}/state"))
    run_concurrently(spark, *write_tasks)
    return Preparation(_read_splits(spark, folder), **report)


def audit_splits(preparation: Preparation) -> DataFrame:
    """Summarize row counts, missing values and prices per split and overall (``'all'``)."""
    missing_count = sum(
        (F.col(name).isNull() | F.isnan(name)).cast("int")
        for name in preparation.features
    )
    summary_df = preparation.rows.rollup("split").agg(
        F.count("*").alias("nb_rows"),
        F.lit(len(preparation.features)).alias("nb_features"),
        F.sum(missing_count).alias("null_cells"),
        F.min("prix").alias("prix_min"),
        F.max("prix").alias("prix_max"),
        F.avg("prix").alias("prix_moyen"),
    )
    return summary_df.fillna({"split": "all"})


def _read_splits(spark: SparkSession, folder: str) -> DataFrame:
    return read_parquet_dirs(
        spark, {**PREPARED_SCHEMA, **_DISPLAY_SCHEMA}, f"{folder}/sets"
    )
