"""Tests for distributed quantile, aggregation, ordering and join operators, against NumPy and sorted lists."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from darlake.operators.aggregates import aggregate_with_medians, aggregate_with_total
from darlake.operators.joins import is_broadcastable, lookup_join
from darlake.operators.ordering import keep_first, preview, sample_rows, with_row_number
from darlake.operators.quantiles import (
    compute_column_quantiles,
    compute_group_quantiles,
    compute_order_statistics,
)
from darlake.session import create_local_dataframe
from tests.support import assert_same_rows, column, get_executed_plan

PROBABILITIES = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1.0}


def generate_samples() -> dict[str | None, list[float]]:
    rng = random.Random(3)
    return {
        "one": [4.0],
        "even": [1.0, 2.0, 3.0, 10.0],
        "constant": [7.5] * 50,
        "one hot value": [1e6] * 900 + [rng.uniform(0, 2e6) for _ in range(600)],
        "signed": [-0.0, 0.0]
        + [rng.gauss(0, 1) * 10 ** rng.randrange(-30, 30) for _ in range(999)],
        "one bucket": [1e9 + rng.random() for _ in range(20_000)],
        "clustered": [
            1 + rng.random() * 10 ** -rng.randrange(4, 14) for _ in range(2_000)
        ],
        None: [3.0, 1.0],
    }


@pytest.fixture(scope="module")
def values(spark):
    groups = {**generate_samples(), "empty": []}
    rows = [
        {"name": name, "value": value}
        for name, samples in groups.items()
        for value in [*samples, None]
    ]
    return create_local_dataframe(spark, rows, {"name": "string", "value": "double"})


def test_group_quantiles_match_numpy(values, as_on_a_cluster):
    actual = {
        row.name: row[1:]
        for row in compute_group_quantiles(
            values, "value", PROBABILITIES, ["name"]
        ).collect()
    }
    assert actual == {
        name: pytest.approx(
            (len(samples), *np.quantile(samples, list(PROBABILITIES.values()))),
            rel=1e-14,
            abs=0,
        )
        for name, samples in generate_samples().items()
    }


@pytest.mark.parametrize("name", [name for name in generate_samples() if name])
def test_column_quantiles_match_numpy(values, name):
    probabilities = list(PROBABILITIES.values())
    df = values.filter(F.col("name") == name).withColumn(
        "nothing", F.lit(None).cast("double")
    )
    expected = pytest.approx(
        np.quantile(generate_samples()[name], probabilities).tolist(), rel=1e-14, abs=0
    )
    assert compute_column_quantiles(df, ["value", "nothing"], probabilities) == {
        "value": expected
    }


def test_order_statistics_preserve_integers_beyond_double_precision(spark):
    df = spark.range(2**62, 2**62 + 50_000)
    assert compute_order_statistics(df, ["id"], lambda count: [count // 3]) == {
        "id": (50_000, {16_666: 2**62 + 16_666})
    }


def test_group_quantiles_scan_once_without_buffering_groups(spark):
    df = spark.range(1000).select(
        (F.col("id") % 3).alias("key"), F.col("id").cast("double").alias("value")
    )
    plan = get_executed_plan(
        compute_group_quantiles(df, "value", {"middle": 0.5}, ["key"])
    )
    assert (
        "ReusedExchange" in plan
        and "percentile" not in plan
        and "SinglePartition" not in plan
    )


def test_all_null_groups_keep_other_aggregates(values):
    report_df = aggregate_with_medians(
        values, ["name"], {"middle": "value"}, rows=F.count("*")
    )
    actual = {row.name: (row.rows, row.middle) for row in report_df.collect()}
    assert (actual["empty"], actual[None], actual["even"]) == (
        (1, None),
        (3, 2.0),
        (5, 2.5),
    )


def test_empty_input_returns_total_row(values):
    empty_df = values.filter(F.col("name") == "absent")
    assert_same_rows(
        aggregate_with_total(empty_df, "name", top=F.max("value")).collect(),
        [(True, None, 0, None)],
    )
    assert_same_rows(
        aggregate_with_medians(
            empty_df, [], {"middle": "value"}, rows=F.count("*")
        ).collect(),
        [(0, None)],
    )


def test_row_numbers_are_consecutive_across_partitions(spark, as_on_a_cluster):
    numbered_df = with_row_number(
        spark.range(5_000).repartition(5), [F.desc("id")], "place", start=2**40
    )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert column(numbered_df, "place", order="id") == list(
        range(2**40 + 4_999, 2**40 - 1, -1)
    )
    assert with_row_number(spark.range(0), ["id"], "place").isEmpty()


def test_keep_first_limits_skewed_group_before_shuffle(spark):
    deduped_df = keep_first(
        spark.range(1000).withColumn("key", F.when(F.col("id") > 900, 1)),
        ["key"],
        ["id"],
    )
    assert column(deduped_df, "id", order="id") == [0, 901]
    pre_shuffle_plan = get_executed_plan(deduped_df).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize(
    ("size", "ranks"), [(0, []), (2, [1, 2]), (4, [1, 2, 3, 4]), (9, [1, 2, 3, 8, 9])]
)
def test_preview_returns_head_and_tail_without_duplicates(spark, size, ranks):
    preview_rows = preview(spark.range(1, size + 1), ["id"], head=3, tail=2).collect()
    assert [(row.id, row.rank_no) for row in preview_rows] == list(zip(ranks, ranks))


def test_sampling_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(20_000)
    sampled_ids = column(sample_rows(df, "id", 500, seed=42), "id", order="id")
    assert sampled_ids == column(
        sample_rows(df.repartition(7), "id", 500, seed=42), "id", order="id"
    )
    assert sampled_ids != column(sample_rows(df, "id", 500, seed=43), "id", order="id")
    assert (
        len(set(sampled_ids)) == 500
        and 200 < sum(row_id < 10_000 for row_id in sampled_ids) < 300
    )


def test_lookup_is_broadcast_only_within_size_threshold(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    small_df, large_df = (
        session.range(10).withColumn("text", F.lit("é" * length))
        for length in (50, 100)
    )
    assert (
        is_broadcastable(small_df)
        and not is_broadcastable(large_df)
        and not is_broadcastable(small_df, small_df)
    )
    assert "Broadcast" in get_executed_plan(
        lookup_join(session.range(1_000), small_df, ["id"])
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_on_a_cluster, how):
    id_col = F.col("id")
    join_key = (
        F.when(id_col % 4 == 0, 2).when(id_col % 4 == 1, 3).when(id_col % 8 > 2, id_col)
    )
    skewed_df = spark.range(4_000).withColumn("key", join_key)
    lookup_df = spark.range(0, 4_000, 2).select(id_col.alias("key"), -id_col)
    salted_df = lookup_join(skewed_df, lookup_df, ["key"], how)
    assert_same_rows(
        salted_df.collect(), skewed_df.join(lookup_df, "key", how).collect()
    )
    assert "Broadcast" not in get_executed_plan(salted_df)


def test_skewed_join_key_is_spread_across_partitions(spark, as_on_a_cluster):
    skewed_df = spark.range(40_000).withColumn("key", F.col("id") * (F.col("id") % 2))
    joined_df = lookup_join(skewed_df, spark.range(40_000).toDF("key"), ["key"])
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 8_000
    )
