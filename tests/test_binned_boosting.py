"""Tests for large-scale binned gradient boosting, with MLlib as the reference. All listings are synthetic."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from darlake.models import binned_boosting, binned_forest, regressors
from darlake.models.regressors import PriceModel
from darlake.operators.features import MODEL_FEATURES
from tests.support import column

fit_binned = partial(regressors.fit_boosted_trees, mllib_rows=0)


@pytest.fixture
def homes(spark, monkeypatch):
    monkeypatch.setattr(binned_forest, "_ROWS_PER_BLOCK", 1000)
    monkeypatch.setattr(binned_boosting, "_TREES_PER_CACHE", 3)
    rng = np.random.default_rng(1)
    cardinalities = {
        "surface_m2": 120,
        "ville_enc": 40,
        "type_bien_enc": 5,
        "etage_num": 9,
    }
    pdf = pd.DataFrame(
        {
            name: rng.integers(cardinalities.get(name, 2), size=3000)
            for name in MODEL_FEATURES
        }
    )
    pdf = pd.concat([pdf, pdf[:1000]], ignore_index=True)
    pdf["prix"] = (
        (30 + pdf.surface_m2) * (8e3 + 150 * pdf.ville_enc)
        + 3e5 * pdf.piscine
        + 4e4 * pdf.etage_num
    )
    pdf["prix"] += 9e4 * pdf.type_bien_enc + rng.normal(0, 3e4, len(pdf))
    return spark.createDataFrame(
        pdf.assign(
            ingest_seq=pdf.index, source_enc=1, surface_m2=pdf.surface_m2 / 40 - 1
        )
    )


def predict_prices(model, df):
    return column(model.predict(df), "prix_predit")


@pytest.mark.parametrize(("rounds", "depth"), [(2, 0), (7, 4)])
def test_predictions_and_importances_match_mllib(homes, rounds, depth):
    model = fit_binned(homes, rounds, depth)
    mllib_model = regressors.fit_boosted_trees(homes, rounds, depth)
    assert predict_prices(model, homes) == pytest.approx(
        predict_prices(mllib_model, homes), rel=1e-9
    )
    assert model.importances() == pytest.approx(mllib_model.importances(), abs=1e-9)
    assert model.importances()["source_enc"] == 0


def test_model_is_unaffected_by_partitioning_parallelism_and_reload(
    spark, homes, monkeypatch, tmp_path
):
    model = fit_binned(homes, 4, 2)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    fit_binned(homes.repartition(5), 4, 2).save(spark, str(tmp_path))
    reloaded = PriceModel.load(spark, str(tmp_path))
    assert predict_prices(reloaded, homes) == predict_prices(model, homes)
    assert reloaded.importances() == model.importances()
    assert predict_prices(reloaded, homes.where("prix < 0")) == []


def test_large_dataset_uses_binned_boosting_and_unpersists_rdds(spark, monkeypatch):
    persisted_rdds = []
    rdd_class = type(spark.sparkContext.emptyRDD())
    persist = rdd_class.persist
    monkeypatch.setattr(
        rdd_class,
        "persist",
        lambda rdd, level: persisted_rdds.append(rdd) or persist(rdd, level),
    )
    monkeypatch.setattr(
        regressors.GBTRegressor,
        "fit",
        lambda *_: pytest.fail("a pass over single rows"),
    )
    features = dict.fromkeys(MODEL_FEATURES, F.lit(0.0)) | {
        "surface_m2": F.col("ingest_seq") % 4 * 30.0 + 60
    }
    df = (
        spark.range(300_000)
        .toDF("ingest_seq")
        .withColumns(features)
        .withColumn("prix", F.col("surface_m2") * 1e4)
    )
    model = regressors.fit_boosted_trees(df, rounds=3)
    assert model.predict(df).where("prix_predit = prix").count() == 300_000
    assert persisted_rdds and not any(rdd.is_cached for rdd in persisted_rdds)
