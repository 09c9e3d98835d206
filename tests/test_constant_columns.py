"""Tests for statistics on constant columns whose variance is not exactly 0 when merged across partitions."""

import pytest
from pyspark.sql import functions as F

from darlake.operators.distributions import correlations, label_skew, trend_lines
from darlake.operators.evaluation import regression_metrics
from darlake.operators.features import fit_scaler, standardize


@pytest.mark.parametrize(
    ("rows_per_partition", "value"), [(7, 1e6), (49, 1.0), (35, 85.3)]
)
def test_constant_column_is_treated_as_zero_variance(spark, rows_per_partition, value):
    df = spark.range(2 * rows_per_partition, numPartitions=2).select(
        F.lit("Villa").alias("type_bien"),
        F.lit(value).alias("prix"),
        (F.col("id") * 1e4).alias("prix_predit"),
    )
    assert regression_metrics(df, [], actual="prix").first().r2_score is None
    pairs = (
        correlations(df, ["prix", "prix_predit"])
        .filter("correlation IS NOT NULL")
        .collect()
    )
    assert [row[:2] for row in pairs] == [("prix_predit", "prix_predit")]
    assert {
        row[2:] for row in trend_lines(df, "prix", "prix_predit", "type_bien").collect()
    } == {(None,) * 4}
    assert {
        row.prix for row in standardize(df, *fit_scaler(df, ["prix"])).collect()
    } == {0}
    assert label_skew(df).first().skew_prix == 0
