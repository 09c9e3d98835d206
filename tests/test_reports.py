"""Tests for report edge cases, error bounds of approximate aggregates, and published datasets."""

import math
from decimal import Decimal

import pytest

from darlake.errors import MissingInputError
from darlake.operators import distributions, evaluation, market
from darlake.plans import (
    dashboard,
    dashboard_sql,
    exploration,
    exploration_sql,
    listings,
    preparation,
)
from darlake.plans.inputs_sql import RAW_CTE, STORED_CTE
from darlake.session import create_local_dataframe
from darlake.sources.commits import VersionedTables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    column,
    get_executed_plan,
    listing,
    collect_records,
    run_duckdb_query,
    table,
    write_tables,
)


def make_numeric_df(spark, **columns):
    rows = (dict(zip(columns, values)) for values in zip(*columns.values()))
    return create_local_dataframe(spark, rows, dict.fromkeys(columns, "double"))


def assert_near_rank(estimate, values, probability, rank_error):
    sorted_values, count = sorted(values), len(values)
    low = math.floor((probability - rank_error) * count)
    high = math.ceil((probability + rank_error) * count + 1)
    assert (
        sorted_values[max(low, 1) - 1]
        <= estimate
        <= sorted_values[min(high, count) - 1]
    )


def test_histogram_assigns_edge_values_to_upper_bin_and_widens_constant_range(spark):
    df = make_numeric_df(
        spark, x=[0.0, 10.0, 49.0, 70.0], same=[5.0] * 4, nothing=[None] * 4
    )
    bins_df = distributions.histogram(
        distributions.unpivot_to_series(df, {"x": 7, "same": 2, "nothing": 3}),
        ["column_name"],
    )
    rows = collect_records(bins_df, "column_name", "bin_no")
    assert [row["nb_values"] for row in rows] == [0, 4] + [1, 1, 0, 0, 1, 0, 1]
    assert [(row["lower_edge"], row["upper_edge"]) for row in rows[:2]] == [
        (4.5, 5),
        (5, 5.5),
    ]


def test_correlations_drop_nulls_pairwise_and_are_null_for_constants(spark):
    large_values = [1e12 + 1, 1e12 + 2, 1e12 + 3, None]
    df = make_numeric_df(
        spark,
        x=large_values,
        y=[6.0, 4.0, 2.0, 9.0],
        z=[0.1, 0.1, 0.1, 7.0],
        e=[None] * 4,
    )
    actual = {
        row[0] + row[1]: row[2:]
        for row in distributions.correlations(df, df.columns).collect()
    }
    assert len(actual) == 16 and actual["xy"] == actual["yx"] == (3, pytest.approx(-1))
    assert (actual["xz"], actual["zz"], actual["ex"], actual["ee"]) == (
        (3, None),
        (4, 1),
        (0, None),
        (0, None),
    )


def test_describe_handles_single_value_and_all_null_columns(spark):
    summary_df = distributions.describe(
        make_numeric_df(spark, one=[3.0, None], none=[None, None]), ["one", "none"]
    )
    assert_same_rows(
        summary_df.collect(),
        [("one", 1, 3.0, None, *[3.0] * 5), ("none", 0, *[None] * 7)],
    )


def test_trend_lines_require_three_rows_and_nonzero_variance(spark):
    groups = {
        "few": [(1, 1), (2, 2)],
        "upright": [(1, 1), (1, 2), (1, 3)],
        "flat": [(1, 5), (2, 5), (3, 5)],
    }
    rows = [
        {"kind": kind, "x": x, "y": y}
        for kind, points in groups.items()
        for x, y in points
    ]
    df = create_local_dataframe(
        spark, rows, {"kind": "string", "x": "double", "y": "double"}
    )
    trends_df = distributions.trend_lines(df, "x", "y", "kind")
    assert_same_rows(
        trends_df.filter("kind <> 'all'").collect(),
        [
            ("few", 2, *[None] * 4),
            ("upright", 3, *[None] * 4),
            ("flat", 3, 0.0, 5.0, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("prices", "skew"),
    [([1.0, 2.0, 3.0, 10.0], 1.7636), ([4.0] * 3, 0), ([1.0, 9.0], None)],
)
def test_skewness_is_bias_corrected(spark, prices, skew):
    row = distributions.label_skew(make_numeric_df(spark, prix=prices)).first()
    assert (row.skew_prix, row.warn_skewed) == (
        pytest.approx(skew, abs=1e-4),
        bool(skew),
    )


def test_regression_metrics_match_hand_computed_values(spark):
    scored_df = make_numeric_df(
        spark, prix_reel=[100.0, 200.0, 300.0], prix_predit=[110.0, 190.0, 330.0]
    )
    metrics = evaluation.regression_metrics(scored_df, []).first()
    assert tuple(metrics) == pytest.approx((3, 0.945, 16.667, 19.149, 8.333), abs=1e-3)


def test_dashboard_rounds_half_up_and_assigns_boundary_prices_to_upper_band(spark):
    rows = (
        {"prix": Decimal(price), "surface_m2": Decimal(8)}
        for price in (100_001, 500_000, 5_000_000)
    )
    facts = table(spark, "fact_annonces", rows)
    measures = market.compute_dashboard_measures(
        facts.filter("prix < 200000"), table(spark, "model_metrics", [])
    )
    assert tuple(measures.first()) == (None, 1, 12_500.13, 0, None)
    assert column(market.price_bands(facts), "tranche_prix", "rank_no") == [
        "< 500k MAD",
        "500k - 1M MAD",
        "> 5M MAD",
    ]


def test_report_uses_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    plan = get_executed_plan(dashboard.parking_premium(spark, tiny_dir))
    assert (
        "PushedFilters: [IsNotNull(prix)]" in plan
        and "ReadSchema: struct<prix:decimal(18,2),parking:int>" in plan
    )


def test_approx_city_quartiles_are_within_one_percent_rank_error(spark, data_dir):
    from_clause = "FROM stored WHERE prix NOT NULL AND ville NOT NULL"
    sql = f"WITH {STORED_CTE} SELECT ville, list(prix::DOUBLE) {from_clause} GROUP BY ville"
    city_prices = dict(run_duckdb_query(data_dir, sql))
    rows = dashboard.approx_city_prices(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (city, len(prices), sum(prices) / len(prices))
            for city, prices in city_prices.items()
        ],
    )
    for row in rows:
        for estimate, probability in zip(row[3:], (0.25, 0.5, 0.75)):
            assert_near_rank(estimate, city_prices[row.ville], probability, 0.01)


def test_approx_raw_profile_is_close_to_exact_profile(spark, data_dir):
    aggregates = "count(*), count(DISTINCT url), count(DISTINCT ville), list(prix) FILTER (prix NOT NULL)"
    sql = (
        f"WITH {RAW_CTE} SELECT source, {aggregates} FROM raw GROUP BY ROLLUP (source)"
    )
    exact_profile = {row[0]: row[1:] for row in run_duckdb_query(data_dir, sql)}
    approx_profile = listings.approx_raw_profile(spark, data_dir).collect()
    assert {(row.is_total, row.source) for row in approx_profile} == {
        (source is None, source) for source in exact_profile
    }
    for row in approx_profile:
        count, url_count, city_count, prices = exact_profile[row.source]
        assert row.nb_annonces == count and (
            row.nb_urls,
            row.nb_villes,
        ) == pytest.approx((url_count, city_count), rel=0.05)
        assert_near_rank(row.prix_median, prices, 0.5, 0.01)


def test_approx_outlier_fences_are_within_tolerance_with_exact_row_counts(
    spark, data_dir
):
    measures = "prix::DOUBLE AS p, surface_m2::DOUBLE AS s, if(s > 0, round_even(p * 100 / s, 0) / 100, NULL)"
    rows = run_duckdb_query(
        data_dir, f"SELECT {measures} FROM fact_annonces WHERE prix NOT NULL"
    )
    for index, fence in enumerate(
        sorted(preparation.approx_outlier_fences(spark, data_dir).collect())
    ):
        values = [row[index] for row in rows if row[index] is not None]
        assert_near_rank(fence.q1, values, 0.25, 0.005)
        assert_near_rank(fence.q3, values, 0.75, 0.005)
        inliers = [
            row
            for row in rows
            if row[index] is None or fence.low_fence <= row[index] <= fence.high_fence
        ]
        assert (fence.rows_before, fence.rows_after) == (len(rows), len(inliers))
        rows = inliers


def test_republishing_replaces_each_dataset(spark, tiny_dir, tmp_path):
    dashboard.publish_dashboard(spark, tiny_dir, str(tmp_path))
    dataset_sizes = dashboard.publish_dashboard(
        spark, tiny_dir, str(tmp_path)
    ).collect()
    assert len(dataset_sizes) == 10
    versioned_tables = VersionedTables(spark, f"{tmp_path}/dashboard")
    with pytest.raises(OSError), versioned_tables.publishing():
        raise OSError("stopped halfway")
    for name, row_count, column_count in dataset_sizes:
        published_df = spark.read.parquet(
            f"{versioned_tables.current()}/{name}.parquet"
        )
        assert_matches_sql(published_df, tiny_dir, getattr(dashboard_sql, name.upper()))
        assert (row_count, column_count) == (
            spark.table(name).count(),
            len(published_df.columns),
        )


def test_explore_market_writes_profiles(spark, tiny_dir, tmp_path):
    exploration.explore_market(spark, tiny_dir, str(tmp_path))
    outputs = {
        path.stem: spark.read.parquet(str(path))
        for path in (tmp_path / "exploration").iterdir()
    }
    assert_matches_sql(outputs["segments"], tiny_dir, exploration_sql.SEGMENT_PROFILES)
    assert_matches_sql(outputs["histograms"], tiny_dir, exploration_sql.HISTOGRAMS)
    assert_matches_sql(outputs["amenities"], tiny_dir, exploration_sql.AMENITY_PROFILE)
    assert (
        outputs["correlations"].count() == 81
        and not outputs["missing_values"].isEmpty()
    )


def test_explore_market_raises_without_clean_listings(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no clean snapshot"):
        exploration.explore_market(
            spark, write_tables(spark, tmp_path, raw_listings=[listing(1, ville=None)])
        )
