"""Tests for streaming jobs: restarts, micro-batch replay, late data and micro-batches with no new training data."""

import os
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from darlake.models.forest_store import ForestStore
from darlake.plans import backfills, preparation_sql
from darlake.sources import storage
from darlake.sources.tables import read_table
from darlake.streaming import jobs
from darlake.streaming.landing import Feed, replay_history
from darlake.streaming.production import ProductionJob
from darlake.streaming.volume import DailyVolume
from tests.brute_force import AdPage
from tests.support import (
    BATCH_1,
    BATCH_2,
    BATCH_3,
    assert_same_rows,
    column,
    listing,
    collect_records,
    run_duckdb_query,
    read_sample_records,
    table,
)


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "landing").mkdir()
    return Feed(str(tmp_path / "landing"), str(tmp_path / "checkpoint"), interval=None)


def publish_listings(spark, feed, rows):
    dir_name = f"delivery-{len(os.listdir(feed.landing))}"
    table(spark, "raw_listings", rows).write.parquet(
        f"{feed.landing}-pending/{dir_name}"
    )
    storage.publish_dir(
        spark, f"{feed.landing}-pending/{dir_name}", f"{feed.landing}/{dir_name}"
    )


def make_listings(ingest_seqs, batch):
    return [
        listing(
            seq, batch_at=batch, surface_m2=50.0 + seq % 30, prix=1e4 * (50 + seq % 30)
        )
        for seq in ingest_seqs
    ]


def test_stream_extracts_listings_from_both_page_layouts(spark, data_dir):
    expected = filter(
        None,
        (
            AdPage(page).listing()
            for page in read_sample_records(data_dir, "detail_pages")
        ),
    )
    assert_same_rows(
        backfills.stream_extract_pages(spark, data_dir).collect(), expected
    )


def test_daily_volume_counts_late_rows_and_deduplicates_redeliveries(
    spark, feed, tmp_path
):
    volume = DailyVolume(spark, str(tmp_path / "volume"))
    late_row = listing(3, date_scraping=date(2020, 1, 1), prix=float("nan"))
    for rows in (
        [listing(1, prix=100.0)] * 2,
        [listing(1, prix=100.0), listing(2, prix=101.0), late_row],
        [],
    ):
        publish_listings(spark, feed, rows)
        jobs.count_daily_volume(spark, feed, volume).awaitTermination()
    totals = volume.totals().collect()
    assert_same_rows(
        totals,
        [
            (date(2020, 1, 1), "portal_a", 1, None),
            (date(2024, 6, 1), "portal_a", 2, 101.0),
        ],
    )


def test_replay_is_idempotent_when_micro_batch_fails_after_writes(
    spark, feed, tmp_path
):
    class FailAfterWriteJob(ProductionJob):
        def process(self, raw_df, batch_key):
            super().process(raw_df, batch_key)
            raise OSError("stopped before the round was marked as done")

    publish_listings(
        spark,
        feed,
        make_listings(range(30), BATCH_1)
        + [listing(40, batch_at=BATCH_2, url=listing(0)["url"])],
    )
    with pytest.raises(StreamingQueryException, match="stopped before"):
        FailAfterWriteJob(spark, str(tmp_path), epochs=1).start(feed).awaitTermination()
    job = ProductionJob(spark, str(tmp_path), epochs=1)
    job.start(feed).awaitTermination()

    assert_same_rows(
        job.run_log().collect(),
        [(BATCH_1, 30, 0, 1, 30, 30, 0, 30), (BATCH_2, 1, 0, 2, 1, 0, 1, 30)],
    )
    assert job.warehouse.read().facts.count() == 30
    assert column(job.forest.reports(), "n_trees", order="run_id") == [10]
    assert read_table(spark, job.forest.tracking_folder, "model_metrics").count() == 1


def test_retraining_skips_micro_batches_with_too_few_new_rows_and_continues(
    spark, feed, tmp_path
):
    store = ForestStore(spark, str(tmp_path / "model"), epochs=1)
    for rows in (
        make_listings(range(5), BATCH_1),
        make_listings(range(30), BATCH_2),
        make_listings(range(30), BATCH_3),
    ):
        publish_listings(spark, feed, rows)
        jobs.retrain_forest(spark, feed, store).awaitTermination()
    assert [
        (run["run_mode"], run["status"], run["n_trees"])
        for run in collect_records(store.reports(), "run_id")
    ] == [
        ("COMPLET", "SKIPPED", 0),
        ("COMPLET", "SUCCESS", 10),
        ("INCRÉMENTAL", "SKIPPED", 10),
    ]


def test_stream_retrain_processes_each_batch_once(spark, tiny_dir):
    first, second = collect_records(
        backfills.stream_retrain(spark, tiny_dir), "round_no"
    )
    batches = sorted(
        {row["batch_at"] for row in read_sample_records(tiny_dir, "raw_listings")}
    )
    assert (first["first_batch"], second["last_batch"]) == (batches[0], batches[-1])
    assert (
        batches.index(second["first_batch"]) == batches.index(first["last_batch"]) + 1
    )
    assert first["input_rows"] + second["input_rows"] == len(
        run_duckdb_query(tiny_dir, preparation_sql.ENGINEER_FEATURES)
    )
    assert [(run["run_mode"], run["n_trees"]) for run in (first, second)] == [
        ("COMPLET", 100),
        ("INCRÉMENTAL", 200),
    ]


def test_stream_scores_each_row_once_and_duplicates_identically(spark, tiny_dir):
    scores = backfills.stream_score(spark, tiny_dir).collect()
    raw = read_sample_records(tiny_dir, "raw_listings")
    assert_same_rows(
        [row[:2] for row in scores], [(row["ingest_seq"], row["url"]) for row in raw]
    )
    assert len(set(scores)) == len({row["ingest_seq"] for row in raw})
    prices = {
        row[0]: row[2]
        for row in run_duckdb_query(tiny_dir, preparation_sql.FEATURES_WITHOUT_SPLIT)
    }
    assert all(
        min(prices.values()) <= row.prix_predit <= max(prices.values())
        for row in scores
    )
    relative_errors = [
        abs(row.prix_predit / prices[row.ingest_seq] - 1)
        for row in scores
        if row.ingest_seq in prices
    ]
    assert sum(relative_errors) / len(relative_errors) < 0.25


def test_interrupted_replay_resumes_from_checkpoint(spark, tmp_path):
    history_df = table(
        spark,
        "raw_listings",
        make_listings([1, 2], BATCH_3)
        + make_listings([3], BATCH_1)
        + make_listings([4, 5], BATCH_2),
    )
    attempts = []

    def record_attempt(batch_df, batch_key):
        attempts.append((batch_key, column(batch_df, "ingest_seq")))
        if len(attempts) == 2:
            raise OSError("stopped")

    def run_replay():
        replay_history(
            history_df,
            "batch_at",
            str(tmp_path),
            lambda feed: feed.each_round(
                feed.read(spark, "raw_listings"), record_attempt
            ),
        )

    with pytest.raises(StreamingQueryException):
        run_replay()
    run_replay()
    batch_keys, micro_batches = zip(*attempts)
    assert (
        micro_batches == ([3], [4, 5], [4, 5], [1, 2])
        and batch_keys[1] == batch_keys[2]
        and len(set(batch_keys)) == 3
    )
    assert "None" not in batch_keys[0]
