"""Tests for feature engineering, fitted state and train/test splits."""

import math

import pytest
from pyspark.sql import functions as F

from darlake.errors import TooFewRowsError
from darlake.models.preparation import Preparation
from darlake.operators import features
from darlake.operators.cleaning import clean_listings
from darlake.operators.encoding import CategoryEncoder
from darlake.operators.features import FeatureState
from darlake.operators.outliers import Fence, fit_fences
from darlake.plans import preparation, preparation_sql
from darlake.session import create_local_dataframe
from tests.support import (
    assert_same_rows,
    column,
    listing,
    collect_records,
    run_duckdb_query,
    table,
    write_tables,
)


def make_features_df(spark, *rows):
    return features.engineer_features(
        clean_listings(table(spark, "raw_listings", rows))
    )


def test_categories_are_trimmed_and_title_cased(spark):
    cases = {
        "el-jadida": "El-Jadida",
        "\xa0M'DIQ\t": "M'Diq",
        "fe\N{COMBINING GRAVE ACCENT}s": "Fe\N{COMBINING GRAVE ACCENT}S",
        "🏡aïn 2mars": "🏡Aïn 2Mars",
        " ": "",
    }
    df = make_features_df(
        spark, *(listing(seq, ville=city) for seq, city in enumerate(cases))
    )
    assert column(df, "ville") == list(cases.values())
    assert set(column(df, "source")) == {"Portal_A"}


def test_counts_are_parsed_from_first_unicode_digit_sequence(spark):
    cases = {
        "7+": 7,
        "2ème sur 5": 2,
        "-1": 1,
        "2.5": 2,
        "٣": 3,
        "१२": 12,
        "𝟡": 9,
        "m²": None,
        "RDC": None,
    }
    df = make_features_df(
        spark, *(listing(seq, etage=text) for seq, text in enumerate(cases))
    )
    assert column(df, "etage_num") == list(cases.values())


def test_iqr_fences_are_fitted_sequentially_on_filtered_rows(spark):
    rows = [
        {"a": a, "b": b}
        for a, b in [(1, 5), (2, 5), (3, 5), (4, None), (100, 99), (None, 5)]
    ]
    assert fit_fences(
        create_local_dataframe(spark, rows, dict.fromkeys("abc", "double")), "abc"
    ) == [
        Fence("a", 2, 4, -4, 10),
        Fence("b", 5, 5, 5, 5),
        Fence("c"),
    ]


def test_encoder_orders_by_code_point_and_maps_unseen_values_to_next_index(
    spark, tmp_path, as_on_a_cluster
):
    def make_cities_df(*names):
        return table(
            spark,
            "raw_listings",
            (listing(seq, ville=name) for seq, name in enumerate(names)),
        )

    CategoryEncoder.fit(
        make_cities_df("Rabat", "Agadir", "Rabat", "🏡", "ｚ", None),
        ["source", "ville"],
    ).save(str(tmp_path))
    encoder = CategoryEncoder.load(spark, str(tmp_path), ["source", "ville"])
    assert column(
        encoder.encode(make_cities_df("Agadir", "Rabat", "ｚ", "🏡", "Fès", None)),
        "ville_enc",
    ) == [0, 1, 2, 3, 4, 4]


def test_reloaded_state_imputes_scales_and_encodes_identically(spark, tmp_path):
    city_surfaces = [("B", 80.0), ("A", 100.0), ("B", None), ("A", None)]
    df = make_features_df(
        spark,
        *(
            listing(seq, ville=city, surface_m2=surface)
            for seq, (city, surface) in enumerate(city_surfaces)
        ),
    )
    fitted = FeatureState.fit(df)
    fitted.save(spark, str(tmp_path))
    reloaded = FeatureState.load(spark, str(tmp_path))
    assert (
        reloaded.fences,
        reloaded.medians["surface_m2"],
        reloaded.modes["ville"],
    ) == (fitted.fences, 90, "A")
    assert_same_rows(reloaded.transform(df).collect(), fitted.transform(df).collect())
    assert column(reloaded.transform(df), "surface_m2") == pytest.approx(
        [-math.sqrt(2), math.sqrt(2), 0, 0]
    )
    assert column(reloaded.transform(df), "etage_num") == [0] * 4


@pytest.mark.parametrize("size", [1, 10, 11, 30_001])
def test_split_holds_out_exactly_20_percent_regardless_of_row_order(spark, size):
    def get_test_ids(df):
        return column(features.split_exactly(df).where("split = 'test'"), "ingest_seq")

    df = spark.range(size).toDF("ingest_seq")
    assert len(get_test_ids(df)) == math.ceil(size / 5)
    assert get_test_ids(df) == get_test_ids(df.repartition(3))


@pytest.mark.parametrize(
    ("rows", "reason"),
    [
        ([], "Only 0"),
        ([listing(seq) for seq in range(9)], "Only 9"),
        ([listing(seq, etage="RDC") for seq in range(20)], "etage_num"),
    ],
)
def test_too_few_complete_rows_raises_descriptive_error(spark, tmp_path, rows, reason):
    with pytest.raises(TooFewRowsError, match=reason):
        preparation.prepare_features(
            spark, write_tables(spark, tmp_path, raw_listings=rows)
        )


def test_holdout_statistics_come_from_training_rows_only(spark, data_dir):
    prepared_pdf = (
        preparation.holdout_features(spark, data_dir)
        .toPandas()
        .set_index("ingest_seq")
        .sort_index()
    )
    features_pdf = (
        preparation.engineer_features(spark, data_dir)
        .toPandas()
        .set_index("ingest_seq")
        .sort_index()
    )
    assert prepared_pdf.groupby("url").split.nunique().max() == 1
    assert 0.17 < (prepared_pdf.drop_duplicates("url").split == "test").mean() < 0.23

    is_train, is_valid = prepared_pdf.split == "train", features_pdf.prix.notna()
    for name in ("prix", "surface_m2", "prix_m2"):
        q1, q3 = features_pdf[name][is_train & is_valid].quantile([0.25, 0.75])
        is_valid &= ~(
            (features_pdf[name] < q1 - 3 * (q3 - q1))
            | (features_pdf[name] > q3 + 3 * (q3 - q1))
        )
    is_valid &= features_pdf.prix.between(100_000, 20_000_000)
    assert prepared_pdf.kept.equals(is_valid)
    for name in ("surface_m2", *features.COUNT_COLUMNS):
        imputed = features_pdf[name].fillna(
            features_pdf[name][is_train & is_valid].median()
        )
        expected = (imputed - imputed[is_train & is_valid].mean()) / imputed[
            is_train & is_valid
        ].std(ddof=0)
        assert prepared_pdf[name].tolist() == pytest.approx(expected.tolist())
    for name in features.CATEGORICAL_COLUMNS:
        codes = {
            label: code
            for code, label in enumerate(
                sorted(set(features_pdf[name][is_train & is_valid]))
            )
        }
        assert prepared_pdf[f"{name}_enc"].tolist() == [
            codes.get(label, len(codes)) for label in features_pdf[name]
        ]


def test_feature_review_matches_saved_outputs(spark, tiny_dir, tmp_path):
    overall_stats, test_stats, train_stats = collect_records(
        preparation.review_features(spark, tiny_dir, str(tmp_path)), "split"
    )
    select_list = "'all', count(*), 14, 0, min(prix), max(prix), avg(prix)"
    sql = f"SELECT {select_list} FROM ({preparation_sql.FEATURES_WITHOUT_SPLIT})"
    assert_same_rows([overall_stats], run_duckdb_query(tiny_dir, sql))
    saved = Preparation.read(spark, f"{tmp_path}/features")
    assert (saved.train_rows, saved.test_rows) == (
        train_stats["nb_rows"],
        test_stats["nb_rows"],
    )
    assert saved.test_rows == math.ceil(saved.steps[-1]["rows_after"] / 5)
    summary_df = spark.read.parquet(f"{tmp_path}/feature_summary")
    assert summary_df.where(F.col("nb_values") == saved.train_rows).count() == 14
