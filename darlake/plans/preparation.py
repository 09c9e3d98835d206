"""Jobs that prepare listing features for price models and audit the results."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.functions.listing import rounded_unit_price, unit_price
from darlake.functions.predicates import all_not_null, passes_all
from darlake.models.preparation import PREPARED_SCHEMA, Preparation, audit_splits
from darlake.operators import distributions, features, outliers, quality
from darlake.operators.cleaning import CleaningRules, deduplicate_listings
from darlake.operators.encoding import CategoryEncoder, count_categories
from darlake.operators.features import (
    CATEGORICAL_COLUMNS,
    FEATURES,
    MODEL_FEATURES,
    FeatureState,
)
from darlake.operators.ordering import with_report_rank
from darlake.operators.outliers import OUTLIER_COLUMNS
from darlake.operators.quantiles import column_medians
from darlake.operators.star import DIMENSIONS
from darlake.plans.inputs import (
    clean_rows,
    build_engineered_features,
    resolve_output_dir,
    prepare_datasets,
    read_stored_listings,
    read_stored_listings_as_doubles,
)
from darlake.session import run_concurrently, create_local_dataframe, stage
from darlake.sources.tables import read_table

BINS_BEFORE = {"prix": 30, "surface_m2": 30}
BINS_AFTER = {"surface_m2": 30, "prix": 25, "log_prix": 25}


def engineer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive features from cleaned listings with a price: normalize categories and fill missing flags and counts."""
    return build_engineered_features(spark, data_dir)


def prepare_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove outliers, impute, encode, standardize and split, then save the datasets, fitted state and a report."""
    return prepare_datasets(spark, data_dir, out_dir).rows.select(*PREPARED_SCHEMA)


def holdout_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prepare features without leakage: split by URL first, and fit every statistic on training rows only."""
    split_df = stage(features.split_by_url(build_engineered_features(spark, data_dir)))
    state = FeatureState.fit(split_df.filter(F.col("split") == "train"))
    state.save(spark, f"{resolve_output_dir(spark, out_dir)}/holdout_state")
    prepared_df = state.transform(
        split_df.withColumn("kept", features.is_trainable(state.fences))
    )
    return prepared_df.select(
        "ingest_seq", "url", "split", "kept", "prix", *MODEL_FEATURES
    )


def review_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Prepare features, write training feature statistics to ``feature_summary`` and audit the saved splits."""
    output_root = resolve_output_dir(spark, out_dir)
    prepare_datasets(spark, data_dir, output_root)
    preparation = Preparation.read(spark, f"{output_root}/features")
    distributions.describe(preparation.train, preparation.features).write.parquet(
        f"{output_root}/feature_summary", "overwrite"
    )
    return audit_splits(preparation)


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows dropped by each cleaning and preparation rule, from raw listings to model input."""
    raw_df = read_table(spark, data_dir, "raw_listings")
    deduplicated_df = stage(
        deduplicate_listings(raw_df).select(
            "ville", "prix", "surface_m2", rounded_unit_price().alias("prix_m2")
        )
    )
    cleaning_filters = {
        **CleaningRules().filters(),
        "no_price": F.col("prix").isNotNull(),
    }
    fences = outliers.fit_fences(deduplicated_df.filter(passes_all(cleaning_filters)))
    deduplicated_count, remaining_counts = quality.surviving_counts(
        deduplicated_df, {**cleaning_filters, **features.build_training_filters(fences)}
    )
    steps = quality.build_funnel_steps(
        raw_df.count(), {"duplicates": deduplicated_count, **remaining_counts}
    )
    return create_local_dataframe(spark, steps, quality.FUNNEL_STEP_SCHEMA)


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the prepared features and rank features by correlation with price."""
    features_df = stage(build_engineered_features(spark, data_dir).drop("url"))
    state = FeatureState.fit(features_df)
    prepared_df = state.transform(
        features_df.filter(features.is_trainable(state.fences))
    )
    correlations_df = distributions.correlations(
        prepared_df, ("prix", *FEATURES)
    ).filter(F.col("column_a") != F.col("column_b"))
    ranked_df = with_report_rank(
        correlations_df,
        [F.desc_nulls_last("correlation"), "column_b"],
        within=["column_a"],
    )
    target_rank = F.when(F.col("column_a") == "prix", F.col("rank_no"))
    return ranked_df.select(
        "column_a", "column_b", "correlation", target_rank.alias("target_rank")
    )


def target_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the skewness of the raw and log-transformed training prices."""
    return distributions.label_skew(
        _filter_trainable_rows(_stage_clean_measures(spark, data_dir))
    )


def before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distributions of price and area before and after feature preparation."""
    clean_df = _stage_clean_measures(spark, data_dir)
    trainable_df = _filter_trainable_rows(clean_df)
    imputed_df = trainable_df.fillna(
        column_medians(trainable_df, ["surface_m2"])
    ).withColumn("log_prix", F.log1p("prix"))
    before_df = distributions.unpivot_to_series(clean_df, BINS_BEFORE).withColumn(
        "stage", F.lit("before")
    )
    after_df = distributions.unpivot_to_series(imputed_df, BINS_AFTER).withColumn(
        "stage", F.lit("after")
    )
    return distributions.histogram(
        before_df.unionByName(after_df), ["stage", "column_name"]
    ).drop("series_std")


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outlier fences for the stored prices, areas and unit prices, fitted in three sequential filter passes."""
    return _report_stored_outliers(spark, data_dir, outliers.exact_quartiles)


def approx_outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three outlier passes with approximate quartiles to avoid shuffling the values."""
    return _report_stored_outliers(spark, data_dir, outliers.approx_quartiles)


def impute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric nulls with medians and categorical nulls with modes for stored listings with a price."""
    numeric_columns = ("surface_m2", "prix_m2")
    priced_df = (
        read_stored_listings_as_doubles(spark, data_dir, *DIMENSIONS)
        .filter(all_not_null("prix"))
        .withColumn("prix_m2", unit_price())
    )
    medians, modes = run_concurrently(
        spark,
        partial(column_medians, priced_df, numeric_columns),
        partial(features.fit_modes, priced_df, CATEGORICAL_COLUMNS),
    )
    fill_values = {**medians, **modes}
    imputed_count = sum(
        (F.col(name).isNull().cast("int") for name in fill_values), F.lit(0)
    )
    return priced_df.select(
        "id", *CATEGORICAL_COLUMNS, *numeric_columns, imputed_count.alias("nb_filled")
    ).fillna(fill_values)


def category_codes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit and save a category encoder for the stored listings, and return each code's count and decoded label."""
    listings_df = read_stored_listings(spark, data_dir, *DIMENSIONS).select(
        "id", *CATEGORICAL_COLUMNS
    )
    encoder_path = f"{resolve_output_dir(spark, out_dir)}/codes"
    encoder = CategoryEncoder.fit(listings_df, CATEGORICAL_COLUMNS)
    encoder.save(encoder_path)
    encoded_df = encoder.encode(listings_df).select(
        *(F.col(f"{name}_enc").alias(name) for name in CATEGORICAL_COLUMNS)
    )
    counts_df = count_categories(encoded_df, CATEGORICAL_COLUMNS).toDF(
        "column_name", "code", "nb_annonces"
    )
    decoded_df = CategoryEncoder.load(spark, encoder_path, CATEGORICAL_COLUMNS).decode(
        counts_df
    )
    return decoded_df.filter(all_not_null("label")).select(
        "column_name", "code", "label", "nb_annonces"
    )


def _stage_clean_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage(clean_rows(spark, data_dir).select(*OUTLIER_COLUMNS))


def _filter_trainable_rows(measures_df: DataFrame) -> DataFrame:
    """Return the rows that pass the feature preparation filters, without encoding or splitting them."""
    priced_df = measures_df.filter(all_not_null("prix"))
    return priced_df.filter(features.is_trainable(outliers.fit_fences(priced_df)))


def _report_stored_outliers(
    spark: SparkSession, data_dir: str, quartiles: outliers.QuartileFunction
) -> DataFrame:
    priced_df = (
        read_stored_listings_as_doubles(spark, data_dir)
        .filter(all_not_null("prix"))
        .withColumn("prix_m2", rounded_unit_price())
    )
    return outliers.build_fence_report(
        priced_df, outliers.fit_fences(priced_df, quartiles=quartiles)
    )
