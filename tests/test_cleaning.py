"""Tests for cleaning rules, snapshots and batch data quality checks."""

import json

import pytest

from darlake.errors import MissingInputError
from darlake.functions.listing import capitalized_type
from darlake.operators.cleaning import CleaningRules, clean_listings, union_sources
from darlake.operators.profiles import compute_batch_stats
from darlake.operators.quality import validate_batches
from darlake.sources.reports import write_daily_reports
from darlake.sources.snapshots import (
    latest_snapshot,
    read_snapshots,
    refresh_snapshots,
    write_snapshots,
)
from tests.support import (
    BATCH_2,
    BATCH_3,
    assert_same_rows,
    column,
    get_executed_plan,
    listing,
    collect_records,
    run_duckdb_query,
    table,
)


def run_cleaning(spark, *rows, **options):
    return clean_listings(table(spark, "raw_listings", rows), **options)


def combine(spark, root, *rows):
    write_snapshots(
        table(spark, "raw_listings", rows), run_cleaning(spark, *rows), root
    )


def test_deduplication_runs_before_range_filters(spark):
    rows = [
        listing(1, titre="T", source="portal_b"),
        listing(2, titre="T", prix=20_000.0),
    ]
    assert run_cleaning(spark, *rows).isEmpty()


def test_deduplicates_exact_matches_within_each_batch(spark):
    titles = [None, "", "T", "t", "T ", "T"]
    rows = [listing(seq, titre=title) for seq, title in enumerate(titles)] + [
        listing(9, titre="T", batch_at=BATCH_2)
    ]
    assert column(run_cleaning(spark, *rows, *rows), "ingest_seq") == [0, 2, 3, 4, 9]


@pytest.mark.parametrize(
    ("name", "values"),
    [
        ("prix", [49_999.0, 50_000_001.0, 50_000.0, 50_000_000.0, None, float("nan")]),
        ("surface_m2", [9.0, 10_001.0, 10.0, 10_000.0, None, float("nan")]),
        ("ville", [None, "", " ", "Rabat", "Inconnu", "nan"]),
    ],
)
def test_filter_boundary_values(spark, name, values):
    rows = (listing(seq, **{name: value}) for seq, value in enumerate(values))
    assert column(run_cleaning(spark, *rows), "ingest_seq") == [2, 3, 4, 5]


def test_normalizes_property_types_with_default_and_capitalized_rules(spark):
    rows = [
        listing(seq, type_bien=raw_type)
        for seq, raw_type in enumerate(
            ["VILLA", "villa ", "Local Commercial", "", None]
        )
    ]
    assert (
        column(run_cleaning(spark, *rows), "type_bien")
        == ["Villa"] + ["Appartement"] * 4
    )
    capitalized_df = run_cleaning(
        spark, *rows, rules=CleaningRules(standard_type=capitalized_type)
    )
    assert (
        column(capitalized_df, "type_bien")
        == ["Villa", "Villa ", "Local commercial"] + ["Appartement"] * 2
    )


def test_derived_columns(spark):
    rows = [
        listing(1, prix=200_002.0, surface_m2=16.0, parking=1, jardin=1),
        listing(2, prix=None, balcon=None),
    ]
    derived = [
        (row["prix_m2"], row["score_equipements"])
        for row in collect_records(run_cleaning(spark, *rows), "ingest_seq")
    ]
    assert derived == [(12_500.12, 2), (None, None)]


def test_cleaning_is_idempotent_and_uses_one_shuffle(spark):
    cleaned_df = run_cleaning(
        spark,
        *(listing(seq, titre=str(seq % 3), prix=seq * 40_000.0) for seq in range(9)),
    )
    assert_same_rows(
        clean_listings(cleaned_df).select(cleaned_df.columns).collect(),
        cleaned_df.collect(),
    )
    assert get_executed_plan(cleaned_df).count("Exchange") == 1


def test_drops_rows_from_source_missing_surface_column(spark):
    complete_df, partial_df = (
        table(spark, "raw_listings", [listing(seq)]) for seq in (1, 2)
    )
    union_df = union_sources(
        complete_df,
        partial_df.drop("surface_m2", "titre"),
        keep=["ingest_seq", "batch_at"],
    )
    assert [
        (row["source_rank"], row["surface_m2"], row["titre"])
        for row in collect_records(union_df, "ingest_seq")
    ] == [
        (0, 90, "Annonce 1"),
        (1, 0, ""),
    ]
    assert column(
        clean_listings(union_df, order=["source_rank", "ingest_seq"]), "ingest_seq"
    ) == [1]


def test_snapshots_are_sorted_and_overwritten_per_batch(
    spark, tmp_path, as_on_a_cluster
):
    root = str(tmp_path)
    combine(spark, root, listing(1), listing(2, batch_at=BATCH_2))
    rerun_rows = [
        listing(3, source="portal_b", ville="Agadir"),
        listing(4, prix=None),
        listing(5),
        listing(6, prix=60_000.0),
        listing(7, ville="Fès"),
    ]
    combine(spark, root, *rerun_rows)
    assert column(read_snapshots(spark, root), "ingest_seq") == [2, 3, 4, 5, 6, 7]
    assert column(latest_snapshot(spark, root), "ingest_seq") == [2]
    parquet_scan = f"read_parquet('{root}/*/*.parquet', filename = true, file_row_number = true, hive_partitioning = false)"
    stored_rows = run_duckdb_query(
        root,
        f"SELECT ingest_seq FROM {parquet_scan} ORDER BY filename, file_row_number",
    )
    assert [seq for (seq,) in stored_rows] == [7, 6, 5, 4, 3, 2]


def test_batch_rerun_with_no_valid_rows_removes_stale_rows(spark, tmp_path):
    root = str(tmp_path)
    batch_at = BATCH_2.replace(microsecond=120_000)
    combine(
        spark,
        root,
        listing(1),
        listing(2, batch_at=batch_at),
        listing(3, batch_at=BATCH_3),
    )
    combine(
        spark,
        root,
        listing(2, batch_at=batch_at, prix=5.0),
        listing(3, batch_at=BATCH_3, prix=5.0),
    )
    assert column(read_snapshots(spark, root), "ingest_seq") == [1]
    assert latest_snapshot(spark, root).isEmpty()


def test_refresh_rewrites_only_changed_batches(spark, tmp_path):
    def refresh_and_list_files(*rows):
        refresh_snapshots(table(spark, "raw_listings", rows), str(tmp_path))
        return sorted(tmp_path.glob("*/*.parquet"))

    batch_1_file, batch_2_file = refresh_and_list_files(
        listing(1), listing(2, batch_at=BATCH_2)
    )
    assert refresh_and_list_files(listing(1), listing(2, batch_at=BATCH_2)) == [
        batch_1_file,
        batch_2_file,
    ]
    unchanged_file, rewritten_file = refresh_and_list_files(
        listing(1), listing(2, batch_at=BATCH_2, prix=1e6)
    )
    assert unchanged_file == batch_1_file and rewritten_file != batch_2_file
    assert column(latest_snapshot(spark, str(tmp_path)), "prix") == [1e6]


def test_missing_snapshot_raises_missing_input_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no clean snapshot"):
        latest_snapshot(spark, str(tmp_path / "nothing"))


def test_batch_validation_warns_only_below_thresholds(spark):
    def make_batch(num_rows, num_priced, **fields):
        return [
            listing(seq, prix=0.0 if seq < num_priced else float("nan"), **fields)
            for seq in range(num_rows)
        ]

    rows = (
        make_batch(10, 5)
        + make_batch(9, 4, source="portal_b")
        + make_batch(1, 1, source="other", batch_at=BATCH_2)
    )
    checks = collect_records(
        validate_batches(table(spark, "raw_listings", rows)), "batch_at", "source"
    )
    assert [
        [name for name, value in row.items() if value is True] for row in checks
    ] == [
        [],
        ["warn_few_rows", "warn_few_prices"],
        ["warn_missing"],
        ["warn_missing"],
    ]


def test_later_batch_overwrites_only_its_daily_report_partition(spark, tmp_path):
    initial_rows = [listing(1), listing(2, batch_at=BATCH_3)]
    for rows in (
        initial_rows,
        [listing(seq, batch_at=BATCH_2, prix=None) for seq in (3, 4)],
    ):
        write_daily_reports(
            compute_batch_stats(run_cleaning(spark, *rows)), str(tmp_path)
        )
    reports = [
        json.loads(path.read_text()) for path in sorted(tmp_path.glob("day=*/*.json"))
    ]
    assert [
        (report["total_annonces"], report["prix_median"]) for report in reports
    ] == [(2, None), (1, 900_000)]
