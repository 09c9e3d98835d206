"""Tests for how the production job stores each micro-batch's clean listings. All listings are synthetic."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from darlake.operators.profiles import compute_batch_stats
from darlake.session import stage, staging
from darlake.sources import snapshots
from darlake.streaming.production import ProductionJob
from tests.support import (
    BATCH_1,
    BATCH_2,
    assert_same_rows,
    column,
    get_executed_plan,
    listing,
    table,
)


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_staged_listings_are_read_with_column_pruning_and_deleted_after_micro_batch(
    spark, tmp_path, monkeypatch
):
    job = ProductionJob(spark, str(tmp_path))
    reads = []
    monkeypatch.setattr(
        job.forest,
        "train",
        lambda df, **_: reads.append((get_input_files(df), get_executed_plan(df))),
    )
    job.process(table(spark, "raw_listings", map(listing, range(12))), "first")
    ((files, plan),) = reads
    assert "FileScan parquet" in plan and "description" not in plan
    assert files and not any(file.exists() for file in files)
    assert (
        column(job.run_log(), "inserted", "batch_at") == [12]
        and job.warehouse.read().facts.count() == 12
    )


def test_snapshots_resolve_batches_without_rescanning_listings(
    spark, tmp_path, monkeypatch
):
    job = ProductionJob(spark, str(tmp_path))
    files_read = []
    get_batches = snapshots._batches
    monkeypatch.setattr(job.forest, "train", lambda *_, **__: None)
    monkeypatch.setattr(job, "_load", lambda *_: None)
    monkeypatch.setattr(
        snapshots,
        "_batches",
        lambda df: files_read.extend(get_input_files(df)) or get_batches(df),
    )
    rows = [
        listing(1),
        listing(1),
        listing(2, url=None),
        listing(3, batch_at=BATCH_2, ville=None, source=None),
    ]
    job.process(stage(table(spark, "raw_listings", rows)), "first")
    assert column(
        snapshots.latest_snapshot(spark, f"{tmp_path}/snapshots", BATCH_1), "ingest_seq"
    ) == [1, 2]
    assert snapshots.latest_snapshot(spark, f"{tmp_path}/snapshots").isEmpty()
    assert not files_read


def test_batch_stats_use_three_scans_and_keep_all_property_types_and_null_categories(
    spark,
):
    rows = [
        listing(seq, type_bien=f"T{seq}", ville=f"V{seq}", prix=1e5 * seq)
        for seq in (1, 2, 3, 4, 5, 6, 6)
    ]
    null_fields = {"type_bien": None, "ville": None, "prix": None}
    rows += [
        listing(7, **null_fields),
        listing(8, batch_at=BATCH_2, **null_fields),
        listing(9, batch_at=None),
    ]
    stats_df = compute_batch_stats(stage(table(spark, "raw_listings", rows)))
    type_counts = [("T6", 2), (None, 1), *((f"T{seq}", 1) for seq in range(1, 6))]
    city_counts = [("V6", 2), (None, 1), ("V1", 1), ("V2", 1), ("V3", 1)]
    first_batch = (BATCH_1, 8, 8, 0, type_counts, city_counts, 27e5 / 7, 4e5, False)
    assert_same_rows(
        stats_df.collect(),
        [first_batch, (BATCH_2, 1, 1, 0, [(None, 1)], [(None, 1)], None, None, True)],
    )
    assert get_executed_plan(stats_df).count("FileScan") == 3
    assert compute_batch_stats(table(spark, "raw_listings", [])).isEmpty()


def test_staging_removes_only_its_own_files_on_failure(spark):
    retained_df = stage(spark.range(3))
    with pytest.raises(OSError, match="stopped"), staging(spark) as stage_temporarily:
        files = get_input_files(stage_temporarily(retained_df))
        raise OSError("stopped")
    assert (
        files and not any(file.exists() for file in files) and retained_df.count() == 3
    )
