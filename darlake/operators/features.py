"""Feature engineering for clean listings.

A few aggregate jobs fit the statistics once into a ``FeatureState``. Applying the state takes only a
projection and three lookup joins, so training, batch scoring and streaming all share the same code.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.functions.listing import amenity_score
from darlake.functions.numbers import seeded_hash
from darlake.functions.predicates import all_not_null, passes_all
from darlake.functions.statistics import is_non_constant
from darlake.functions.text import first_number, normalize_name
from darlake.operators.encoding import CategoryEncoder, count_categories
from darlake.operators.outliers import Fence, build_fence_filters, fit_fences
from darlake.operators.quantiles import column_medians, compute_order_statistics
from darlake.schema import AMENITY_FLAGS, Schema
from darlake.session import run_concurrently
from darlake.sources.reports import read_report, write_report

SEED = 42
TEST_FRACTION = Fraction(1, 5)
# Price range, in dirhams, of the rows used for training.
LABEL_RANGE = (100_000, 20_000_000)

CATEGORICAL_COLUMNS = ("type_bien", "ville", "source")
# Maps each count column to the free-text column it is parsed from.
COUNT_COLUMNS = {
    "chambres_num": "nb_chambres",
    "etage_num": "etage",
    "salles_bain_num": "nb_salles_bain",
}
NUMERIC_COLUMNS = ("surface_m2", "prix_m2", *COUNT_COLUMNS)

FEATURES = (
    "surface_m2",
    *AMENITY_FLAGS,
    "prix_m2",
    "score_equipements",
    *COUNT_COLUMNS,
    *(f"{name}_enc" for name in CATEGORICAL_COLUMNS),
)
# The price per square metre is derived from the label, so exclude it to prevent target leakage.
MODEL_FEATURES = tuple(name for name in FEATURES if name != "prix_m2")

_STATISTICS_SCHEMA: Schema = {
    "fences": "array<struct<column_name:string, q1:double, q3:double, low_fence:double, high_fence:double>>",
    "medians": "map<string,double>",
    "modes": "map<string,string>",
    "means": "map<string,double>",
    "deviations": "map<string,double>",
}

Statistics = Mapping[str, float | None]


def derive_features(listings: DataFrame) -> DataFrame:
    """Normalize categories, fill null flags with 0, score amenities and parse counts. No rows are dropped."""
    return listings.withColumns(
        {
            **{name: normalize_name(F.col(name)) for name in CATEGORICAL_COLUMNS},
            **{flag: F.zeroifnull(flag) for flag in AMENITY_FLAGS},
            "score_equipements": amenity_score(null_as_zero=True),
            **{
                name: first_number(F.col(text_column))
                for name, text_column in COUNT_COLUMNS.items()
            },
        }
    )


def engineer_features(clean_listings: DataFrame) -> DataFrame:
    """Derive features for the clean listings that have a price, dropping the free-text columns."""
    numeric_columns = (
        "prix",
        "surface_m2",
        "prix_m2",
        *AMENITY_FLAGS,
        "score_equipements",
        *COUNT_COLUMNS,
    )
    priced = clean_listings.filter(all_not_null("prix"))
    return derive_features(priced).select(
        "ingest_seq", "batch_at", "url", *CATEGORICAL_COLUMNS, *numeric_columns
    )


def fit_modes(frame: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each column that has non-null values, breaking ties by the smallest value."""
    mode = F.min_by("label", F.struct(-F.col("count"), "label"))
    return dict(
        count_categories(frame, columns).groupBy("column_name").agg(mode).collect()
    )


def fit_scaler(
    frame: DataFrame, columns: Sequence[str]
) -> tuple[Statistics, Statistics]:
    """Return each column's mean and population standard deviation (exactly 0 for a constant column)."""

    def compute_stddev(name: str) -> Column:
        return F.stddev_pop(name) * is_non_constant(F.col(name)).cast("int")

    aggregates = (
        F.struct(*(agg_func(name).alias(name) for name in columns))
        for agg_func in (F.avg, compute_stddev)
    )
    means, stddevs = frame.agg(*aggregates).first()
    return means.asDict(), stddevs.asDict()


def standardize(frame: DataFrame, means: Statistics, stddevs: Statistics) -> DataFrame:
    """Replace each column with its z-score, or with 0 if its fitted standard deviation is 0."""

    def z_score(name: str) -> Column:
        if stddevs[name] == 0:
            return F.lit(0.0)
        return (F.col(name) - F.lit(means[name])) / F.lit(stddevs[name])

    return frame.withColumns({name: z_score(name) for name in means})


def split_exactly(
    frame: DataFrame, share: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split``: ``'test'`` for exactly ``share`` of the rows, rounded up, else ``'train'``.

    The rows with the smallest hashes of ``ingest_seq`` are held out. Only the cutoff is computed,
    so the rows are never sorted and their order is irrelevant.
    """
    row_hash = seeded_hash(F.col("ingest_seq"), seed, "split")
    order_stats = compute_order_statistics(
        frame.select(row_hash.alias("draw")),
        ["draw"],
        lambda count: [math.ceil(count * share) - 1],
    )
    cutoff = max(order_stats["draw"][1].values()) if order_stats else 0
    return frame.withColumn(
        "split", F.when(row_hash <= cutoff, "test").otherwise("train")
    )


def split_by_url(
    frame: DataFrame, share: Fraction = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``split`` from a hash of the URL, so no ad appears in both train and test, even across batches."""
    scaled_hash = (
        F.shiftrightunsigned(seeded_hash(F.col("url"), seed, "split"), 11) / 2**53
    )
    return frame.withColumn(
        "split", F.when(scaled_hash < float(share), "test").otherwise("train")
    )


def build_training_filters(fences: Sequence[Fence]) -> dict[str, Column]:
    """Return the named predicates that a training row must satisfy, in order."""
    return {
        **build_fence_filters(fences),
        "label_range": F.col("prix").between(*LABEL_RANGE),
    }


def is_trainable(fences: Sequence[Fence]) -> Column:
    """Return whether a row passes every filter from ``build_training_filters``."""
    return passes_all(build_training_filters(fences))


@dataclass(frozen=True)
class FeatureState:
    """Fitted statistics and category encoder used to transform listings into features."""

    fences: Sequence[Fence]
    medians: Mapping[str, float]
    modes: Mapping[str, str]
    means: Statistics
    deviations: Statistics
    encoder: CategoryEncoder

    @classmethod
    def fit(
        cls, engineered: DataFrame, fences: Sequence[Fence] | None = None
    ) -> "FeatureState":
        """Fit outlier fences unless provided, then fit the rest on trainable rows. Pass a materialized DataFrame."""
        fences = fences or fit_fences(engineered)
        trainable_df = engineered.filter(is_trainable(fences))

        def fit_numeric_stats() -> tuple[Statistics, Statistics, Statistics]:
            medians = column_medians(trainable_df, NUMERIC_COLUMNS)
            return medians, *fit_scaler(trainable_df.fillna(medians), NUMERIC_COLUMNS)

        (medians, means, stddevs), modes, encoder = run_concurrently(
            engineered.sparkSession,
            fit_numeric_stats,
            partial(fit_modes, trainable_df, CATEGORICAL_COLUMNS),
            partial(CategoryEncoder.fit, trainable_df, CATEGORICAL_COLUMNS),
        )
        return cls(fences, medians, modes, means, stddevs, encoder)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureState":
        """Load a feature state written by ``save``."""
        statistics = read_report(spark, f"{path}/statistics", _STATISTICS_SCHEMA)
        statistics["fences"] = [Fence(**fence) for fence in statistics["fences"]]
        return cls(
            **statistics,
            encoder=CategoryEncoder.load(spark, f"{path}/codes", CATEGORICAL_COLUMNS),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics as JSON and the category codes as Parquet."""
        statistics = {**vars(self), "fences": [vars(fence) for fence in self.fences]}
        write_report(spark, statistics, _STATISTICS_SCHEMA, f"{path}/statistics")
        self.encoder.save(f"{path}/codes")

    def fill_gaps(self, derived: DataFrame) -> DataFrame:
        """Impute missing numeric values with the fitted medians and missing categories with the modes."""
        return derived.fillna({**self.medians, **self.modes})

    def transform(self, derived: DataFrame) -> DataFrame:
        """Impute, encode and standardize. Keep the categorical columns, and the unscaled area as ``square_metres``."""
        imputed = self.fill_gaps(derived).withColumn(
            "square_metres", F.col("surface_m2")
        )
        return standardize(self.encoder.encode(imputed), self.means, self.deviations)
