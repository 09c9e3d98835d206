"""Tests for collection rounds and crawl cursors, using synthetic portal pages."""

import random
from datetime import datetime

import pytest

from darlake.operators import collection, joins
from darlake.plans import backfills, backfills_sql, pages
from darlake.schema import LISTING_SCHEMA
from darlake.session import create_local_dataframe
from darlake.sources.csv_files import read_csv
from darlake.sources.tables import read_table
from darlake.streaming.collector import Collector
from tests.brute_force import simulate_collection_rounds
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    run_duckdb_query,
    read_sample_records,
    table,
    write_tables,
)

SITE_URL = "https://www.portal-a.example"
STAR_TABLES = ("fact_annonces", "dim_localisation", "dim_type_bien", "dim_source")
SAVED_START_PAGES = {"portal_a": 2, "portal_b": 1}


def simulate_rounds_by_source(data_dir, start_pages):
    results = read_sample_records(data_dir, "result_pages")
    details = read_sample_records(data_dir, "detail_pages")
    return {
        source: simulate_collection_rounds(source, page, results, details)
        for source, page in start_pages.items()
    }


def get_round_listings(rounds, index):
    return [
        (
            source,
            number,
            ad["page_num"],
            ad["url"],
            ad["titre"],
            ad["ville"],
            ad["prix"],
            round_result["next_page"],
        )
        for source, source_rounds in rounds.items()
        for round_result in source_rounds[index : index + 1]
        for number, ad in enumerate(round_result["taken"], start=1)
    ]


def summarize_rounds(rounds):
    return [
        (
            source,
            round_num,
            result["first_page"],
            result["next_page"],
            len(result["taken"]),
            result["left"],
            priced_count,
        )
        for source, source_rounds in rounds.items()
        for round_num, result in enumerate(source_rounds, start=1)
        for priced_count in [sum(ad["prix"] is not None for ad in result["taken"])]
    ]


def make_fake_portal(spark, folder, ads_per_page, state_json='{"last_page": 1}'):
    """Write portal tables where each result page links to the given number of active ads and one withdrawn ad."""
    fetch = {"source": "portal_a", "fetched_at": datetime(2024, 6, 1)}
    results = []
    details = [
        {
            **fetch,
            "page_id": 0,
            "url": f"{SITE_URL}/fr/appartement_gone",
            "html": "<p>Retirée</p>",
        }
    ]
    for page, count in ads_per_page.items():
        paths = [f"/fr/appartement_{page}_{number}" for number in range(count)]
        html = "".join(
            f'<a href="{path}"></a>' for path in ["/fr/appartement_gone", *paths]
        )
        results.append(
            {**fetch, "fetch_id": page, "page_num": page, "url": SITE_URL, "html": html}
        )
        for path in paths:
            details.append(
                {
                    **fetch,
                    "page_id": len(details),
                    "url": SITE_URL + path,
                    "html": f"<h1>{path}</h1>",
                }
            )
    cursors = [
        {"source": "portal_a", "state_json": state_json},
        {"source": "retired", "state_json": None},
    ]
    return write_tables(
        spark, folder, result_pages=results, detail_pages=details, crawl_cursors=cursors
    )


def test_second_run_resumes_from_saved_cursor(spark, data_dir, tmp_path):
    rounds = simulate_rounds_by_source(data_dir, SAVED_START_PAGES)
    for index in range(2):
        batch_df = pages.collect_batch(spark, data_dir, str(tmp_path))
        assert_same_rows(batch_df.collect(), get_round_listings(rounds, index))
    written_df = read_csv(
        spark, f"{tmp_path}/collected/run-000001/listings", LISTING_SCHEMA
    )
    first_batch = [
        [ad[name] for name in LISTING_SCHEMA]
        for source_rounds in rounds.values()
        for ad in source_rounds[0]["taken"]
    ]
    assert_same_rows(written_df.collect(), first_batch)


def test_backfill_matches_brute_force_and_exhausts_pages(
    spark, data_dir, tmp_path, as_on_a_cluster
):
    backfill_df = pages.collect_until_end(spark, data_dir, str(tmp_path))
    assert_same_rows(
        backfill_df.collect(),
        summarize_rounds(simulate_rounds_by_source(data_dir, SAVED_START_PAGES)),
    )
    assert pages.collect_batch(spark, data_dir, str(tmp_path)).isEmpty()
    assert not list(tmp_path.glob("collected/run-000002/listings/**/*.csv"))


def test_round_skips_pages_without_listings_and_stops_at_missing_page(spark, tmp_path):
    folder = make_fake_portal(
        spark, tmp_path, {**dict.fromkeys(range(1, 300), 0), 300: 25, 301: 0, 303: 9}
    )
    rounds = simulate_rounds_by_source(folder, {"portal_a": 1})
    assert summarize_rounds(rounds) == [
        ("portal_a", 1, 1, 301, 20, 5, 0),
        ("portal_a", 2, 301, 302, 0, 0, 0),
    ]
    assert_same_rows(
        pages.collect_until_end(spark, folder).collect(), summarize_rounds(rounds)
    )
    assert_same_rows(
        pages.collect_batch(spark, folder).collect(), get_round_listings(rounds, 0)
    )


def test_page_id_filter_is_pushed_down(spark, data_dir):
    filtered_df = collection.filter_pages_by_id(
        read_table(spark, data_dir, "detail_pages"), [3, 5]
    )
    assert "PushedFilters: [In(page_id, [3,5])]" in get_executed_plan(filtered_df)


def test_rounds_are_loaded_into_warehouse_exactly_once_across_runs(
    spark, tiny_dir, tmp_path
):
    star_tables = {name: read_sample_records(tiny_dir, name) for name in STAR_TABLES}
    results, details = (
        read_sample_records(tiny_dir, name) for name in ("result_pages", "detail_pages")
    )
    first_page = max(
        (row for row in results if row["page_num"] == 1),
        key=lambda row: len(row["html"] or ""),
    )
    source = first_page["source"]
    # Repeat one result page nine times to produce several rounds; later rounds only update existing rows.
    results = [
        first_page | {"fetch_id": page, "page_num": page} for page in range(1, 10)
    ]
    crawl_tables = {
        "result_pages": results,
        "detail_pages": details,
        "crawl_cursors": [{"source": source}],
    }
    rounds = simulate_collection_rounds(source, 1, results, details)
    raw_rows = [
        ad | {"ingest_seq": seq, "batch_at": datetime(2024, 7, round_num)}
        for round_num, round_result in enumerate(rounds, start=1)
        for seq, ad in enumerate(round_result["taken"])
    ]
    input_dir = write_tables(
        spark, tmp_path / "in", raw_listings=raw_rows, **crawl_tables, **star_tables
    )
    output_dir = str(tmp_path / "out")

    def run_backfill(**options):
        return sorted(
            backfills.collect_to_warehouse(
                spark, input_dir, output_dir, epochs=1, depth=2, **options
            ).collect()
        )

    first_round_report = run_backfill(one_round=True)
    Collector(spark, f"{output_dir}/collected").collect(
        input_dir, collection.walk_to_end
    )
    report = run_backfill()
    assert (
        len(report) > 2
        and report[:1] == first_round_report
        and run_backfill() == report
    )
    assert [row[source.replace("portal", "next_page")] for row in report] == [
        round_result["next_page"] for round_result in rounds
    ]
    assert [row[3:10] for row in report] == [
        row[1:]
        for row in sorted(run_duckdb_query(input_dir, backfills_sql.SCHEDULED_RUN))
    ]


def test_report_includes_round_with_no_listings(spark, tmp_path):
    folder = make_fake_portal(spark, tmp_path, {1: 0})
    write_tables(spark, tmp_path, **dict.fromkeys(STAR_TABLES, []))
    assert backfills.collect_to_warehouse(spark, folder).collect() == [
        (1, 2, None, 0, 0, 2, 0, 0, 0, 0, None, None)
    ]


def test_report_does_not_rescan_snapshots(spark, tmp_path):
    folder = make_fake_portal(spark, tmp_path, {1: 2})
    write_tables(spark, tmp_path, **dict.fromkeys(STAR_TABLES, []))
    report_df = backfills.collect_to_warehouse(spark, folder)
    assert report_df.collect() == [(1, 2, None, 2, 0, 3, 0, 0, 0, 0, None, None)]
    assert not [path for path in report_df.inputFiles() if "/snapshots/" in path]


def test_backfill_uses_latest_fetch_without_probing_fetches_for_skew(
    spark, as_on_a_cluster, monkeypatch
):
    probed_columns = []
    original_probe = joins._hot_hashes
    monkeypatch.setattr(
        joins,
        "_hot_hashes",
        lambda df, keys: probed_columns.extend(df.columns) or original_probe(df, keys),
    )

    def make_detail_page(page_id, slug, day, html):
        url = slug and f"{SITE_URL}/fr/appartement_{slug}"
        fetched_at = day and datetime(2024, 6, day)
        return {
            "page_id": page_id,
            "source": "portal_a",
            "url": url,
            "fetched_at": fetched_at,
            "html": html,
        }

    details = [
        *(
            make_detail_page(page_id, "often", 1 + page_id % 3, f"<h1>{page_id}</h1>")
            for page_id in range(100)
        ),
        make_detail_page(100, "often", None, "<h1>undated</h1>"),
        *[make_detail_page(101, "twice", 1, "<h1>twice</h1>")] * 2,
        make_detail_page(102, "gone", 1, "<h1>gone</h1>"),
        make_detail_page(103, "gone", 2, None),
        make_detail_page(104, "unlinked", 1, "<h1>unlinked</h1>"),
        make_detail_page(105, None, 1, "<h1>no address</h1>"),
    ]
    html = "".join(
        f'<a href="/fr/appartement_{slug}"></a>'
        for slug in ("gone", "often", "unfetched", "twice")
    )
    results_df = table(
        spark,
        "result_pages",
        [{"source": "portal_a", "page_num": 1, "url": SITE_URL, "html": html}],
    )
    (page,) = collection.walk_to_end(
        results_df, table(spark, "detail_pages", details), {"portal_a": 1}
    ).collect()
    assert [ad.titre for ad in page.listings] == ["98", "twice", "twice"]
    assert "fetched_at" not in probed_columns


def test_collects_nothing_when_cursor_points_to_missing_page(spark, tmp_path):
    assert pages.collect_until_end(
        spark, make_fake_portal(spark, tmp_path, {1: 3, 3: 3}, '{"last_page": 2}')
    ).isEmpty()


@pytest.mark.parametrize(
    ("state", "page"),
    [
        ('{"last_page": 7}', 7),
        ('{"last_page": 7', 1),
        ('{"last_page": 7}x', 1),
        ('{"last_page": "x"}', 1),
        (None, 1),
    ],
)
def test_corrupt_cursor_defaults_to_first_page(spark, state, page):
    cursors_df = table(
        spark, "crawl_cursors", [{"source": "portal_b", "state_json": state}]
    )
    assert collection.get_start_pages(cursors_df) == {"portal_b": page}


def test_multilevel_parallel_prefix_scan_matches_sequential_loop(
    spark, as_on_a_cluster
):
    rng = random.Random(1)
    quota = 7
    page_sizes = []
    expected = []
    for source, page_count in (("long", 100), ("short", 3)):
        collected_count = 0
        for position in range(page_count):
            available_count = rng.choice([0, 1, 2, 3, 7, 12])
            page_sizes.append(
                {"source": source, "position": position, "offered": available_count}
            )
            expected.append((source, position, collected_count))
            collected_count += min(available_count, quota - collected_count % quota)
    df = create_local_dataframe(
        spark, page_sizes, {"source": "string", "position": "bigint", "offered": "int"}
    )
    assert_same_rows(
        collection.count_collected_before_page(df, 100, quota, block_size=5).collect(),
        expected,
    )
