"""Tests for warehouse upserts, surrogate keys, retries and the constraint audit."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from darlake.operators import star
from darlake.operators.quality import audit_constraints
from darlake.operators.star import LOCATION, Star
from darlake.plans import dashboard, dashboard_sql, loading, loading_sql
from darlake.plans.inputs_sql import CLEAN_CTE, STORED_CTE
from darlake.session import stage
from darlake.sources.commits import CommitLog
from darlake.sources.warehouse import Warehouse, _totals, read_star
from tests.brute_force import AdPage
from tests.support import (
    BATCH_1,
    BATCH_2,
    BATCH_3,
    assert_matches_sql,
    assert_same_rows,
    column,
    get_executed_plan,
    listing,
    collect_records,
    read_sample_records,
    table,
    write_tables,
)


def load(spark, warehouse, *rows, **options):
    return warehouse.load(table(spark, "raw_listings", rows), **options)


def stop(*arguments):
    raise OSError("stopped")


def read_warehouse_listings(warehouse):
    return collect_records(warehouse.read().listings(), "url")


@pytest.mark.parametrize("compacted", [True, False])
def test_upsert_of_existing_url_updates_only_price_surface_and_timestamp(
    spark, tmp_path, compacted
):
    warehouse = Warehouse(spark, str(tmp_path))
    load(
        spark,
        warehouse,
        listing(2, url="a", prix=2e5),
        listing(1, url="a", parking=None),
        listing(3, url="b"),
    )
    before, unchanged = read_warehouse_listings(warehouse)
    assert (
        before["titre"],
        before["parking"],
        before["prix"],
        before["created_at"],
    ) == ("Annonce 1", 0, 200_000, BATCH_1)

    load(
        spark,
        warehouse,
        listing(
            4, url="a", batch_at=BATCH_2, prix=None, surface_m2=91.255, ville="Fès"
        ),
    )
    if compacted:
        warehouse.compact()
    updates = {
        "prix": None,
        "surface_m2": Decimal("91.26"),
        "updated_at": BATCH_2,
        "updated_seq": 4,
    }
    assert read_warehouse_listings(warehouse) == [before | updates, unchanged]
    assert column(warehouse.read().dimensions[LOCATION], "ville", order="id_loc") == [
        "Rabat",
        "Fès",
    ]


def test_replays_stale_records_and_empty_batches_leave_listings_unchanged(
    spark, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    old = listing(1, url="a")
    new = listing(2, url="a", batch_at=BATCH_3, prix=1e6)
    assert load(spark, warehouse, old, new, key="round-0") == 1
    expected = read_warehouse_listings(warehouse)
    assert load(spark, warehouse, listing(9), key="round-0") == 1
    for rows in ([old], [old, new], []):
        load(spark, warehouse, *rows)
        assert read_warehouse_listings(warehouse) == expected
    warehouse.compact()
    assert read_warehouse_listings(warehouse) == expected


def test_batch_split_across_loads_keeps_price_from_last_source(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    first = listing(9, url="a", prix=1e5)
    last = listing(2, url="a", source="portal_b", prix=2e5)
    for rows in ([first], [first, last], [first]):
        load(spark, warehouse, *rows)
    assert [row["prix"] for row in read_warehouse_listings(warehouse)] == [200_000]


def test_small_load_skips_fact_scan_and_reads_commit_log_once(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    load(spark, warehouse, listing(1), listing(2))
    for path in tmp_path.glob("fact_annonces/**/*.parquet"):
        path.write_text("Corrupted for the test: any read of the facts now fails.")
    log_reads, original_read = [], CommitLog.read
    monkeypatch.setattr(
        CommitLog, "read", lambda log: log_reads.append(log) or original_read(log)
    )
    prior_fact_count, inserted_df = warehouse.insertions(
        load(spark, warehouse, listing(2), listing(3))
    )
    assert (
        prior_fact_count,
        column(inserted_df, "titre", order="id"),
        len(log_reads),
    ) == (2, ["Annonce 3"], 1)


def test_initial_load_counts_existing_facts_once_with_duplicate_or_null_keys(
    spark, tmp_path, monkeypatch
):
    existing_facts = [{"id": 7, "url": "a", "id_loc": 40}] * 2 + [
        {"id": None, "url": "b"},
        {"id": 3, "url": None},
    ]
    dimensions = {dimension.table: [] for dimension in star.DIMENSIONS}
    initial_star = read_star(
        spark,
        write_tables(
            spark, tmp_path / "in", fact_annonces=existing_facts, **dimensions
        ),
    )
    warehouse = Warehouse(spark, str(tmp_path / "out"), initial_star)
    counts = []
    monkeypatch.setattr(
        "darlake.sources.warehouse._totals",
        lambda rows: counts.append(rows.count()) or _totals(rows),
    )
    load(spark, warehouse, listing(1, url="a"), listing(2))
    assert counts == [4, 1]
    max_id = max(fact.id or 0 for fact in warehouse.read().facts.collect())
    prior_fact_count, inserted_df = warehouse.insertions(
        load(spark, warehouse, listing(3, ville="Fès"))
    )
    assert (prior_fact_count, inserted_df.select("id", "id_loc").collect()) == (
        5,
        [(max_id + 1, 42)],
    )


def test_url_index_is_globally_sorted_without_range_partitioning(
    spark, tmp_path, monkeypatch
):
    staged = {}
    monkeypatch.setattr("darlake.sources.warehouse.URLS_PER_FILE", 20, raising=False)
    monkeypatch.setattr(
        "darlake.sources.warehouse.stage",
        lambda rows, dst: stage(staged.setdefault(dst, rows), dst),
    )
    load(
        spark,
        Warehouse(spark, str(tmp_path)),
        *map(listing, range(79)),
        listing(79, url=None),
    )
    index_dir = tmp_path / "fact_urls" / "load-000001"
    assert "rangepartitioning" not in get_executed_plan(staged[str(index_dir)])
    hashes_per_file = [
        pq.read_table(path)["url_hash"].to_pylist()
        for path in sorted(index_dir.glob("*.parquet"))
    ]
    hashes = [url_hash for file_hashes in hashes_per_file for url_hash in file_hashes]
    assert (len(hashes_per_file), len(hashes)) == (4, 80) and hashes == sorted(hashes)


def test_compaction_rewrites_only_updated_blocks(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), ids_per_block=2)
    load(spark, warehouse, *map(listing, range(1, 7)))
    load(spark, warehouse, listing(4, batch_at=BATCH_2, prix=1e6))
    warehouse.compact()
    assert len(list(tmp_path.glob("fact_annonces/load-000001/block=*"))) == 4
    assert len(list(tmp_path.glob("fact_annonces/load-000003/block=*"))) == 1
    load(spark, warehouse, listing(1, batch_at=BATCH_3, prix=2e6))
    assert [row["prix"] for row in read_warehouse_listings(warehouse)] == [
        2e6,
        9e5,
        9e5,
        1e6,
        9e5,
        9e5,
    ]


def test_uncommitted_load_is_not_visible_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path))
    load(spark, warehouse, listing(1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(CommitLog, "commit", stop)
        load(spark, warehouse, listing(2, ville="Fès"))
    assert len(read_warehouse_listings(warehouse)) == 1
    load(spark, warehouse, listing(2, ville="Fès"))
    assert [
        (row["id"], row["id_loc"]) for row in read_warehouse_listings(warehouse)
    ] == [(1, 1), (2, 2)]
    assert (
        spark.read.parquet(str(tmp_path / "fact_annonces" / "load-000002")).count() == 1
    )


def test_failed_in_place_initial_load_keeps_existing_tables_readable(
    spark, tmp_path, monkeypatch
):
    existing_fact = {**listing(1, prix=None, surface_m2=None), "id": 7}
    dimensions = {dimension.table: [] for dimension in star.DIMENSIONS}
    input_dir = write_tables(
        spark,
        tmp_path,
        raw_listings=[listing(2)],
        fact_annonces=[existing_fact],
        **dimensions,
    )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(CommitLog, "commit", stop)
        loading.load_star_schema(spark, input_dir, out_dir=input_dir)
    assert column(
        loading.load_star_schema(spark, input_dir, out_dir=input_dir), "id", order="url"
    ) == [7, 8]


def test_load_is_idempotent_preserves_ids_and_adds_no_key_violations(
    spark, tiny_dir, tmp_path, as_on_a_cluster
):
    first_run_rows = loading.load_star_schema(spark, tiny_dir, str(tmp_path)).collect()
    assert_same_rows(
        loading.load_star_schema(spark, tiny_dir, str(tmp_path)).collect(),
        first_run_rows,
    )
    existing_keys = {
        (fact["url"], fact["id"])
        for fact in read_sample_records(tiny_dir, "fact_annonces")
    }
    assert existing_keys < {(row.url, row.id) for row in first_run_rows}

    def collect_key_violations(star_schema):
        audit_df = audit_constraints(star_schema, table(spark, "raw_listings", []))
        return audit_df.filter("rule <> 'length'").collect()

    assert_same_rows(
        collect_key_violations(read_star(spark, str(tmp_path))),
        collect_key_violations(read_star(spark, tiny_dir)),
    )
    assert dashboard.star_view(spark, str(tmp_path)).count() == len(first_run_rows)


def test_dimension_upsert_assigns_unique_ids_above_max_and_is_idempotent(
    spark, tiny_dir, tmp_path
):
    members = loading.upsert_dimensions(spark, tiny_dir, str(tmp_path)).collect()
    assert len({(row.dimension, row.member_id) for row in members}) == len(members)
    for row in members:
        max_stored_id = max(
            member.stored_id or 0
            for member in members
            if member.dimension == row.dimension
        )
        assert row.member_id == row.stored_id or (
            row.stored_id is None and row.member_id > max_stored_id
        )

    upserted_dir = write_tables(
        spark,
        tmp_path / "dimensions",
        raw_listings=read_sample_records(tiny_dir, "raw_listings"),
    )
    rerun_members = loading.upsert_dimensions(spark, upserted_dir).collect()
    assert_same_rows(
        rerun_members, [(*row[:3], row.member_id, row.member_id) for row in members]
    )


def test_duplicate_dimension_members_do_not_cause_join_fanout(spark):
    member = {"ville": "Rabat", "quartier": "Inconnu"}
    duplicate_locations_df = table(
        spark, "dim_localisation", [{"id_loc": 7, **member}, {"id_loc": 3, **member}]
    )
    listings_df = star.prepare_for_load(
        table(spark, "raw_listings", [listing(1), listing(2, ville="rabat")])
    )
    assert column(
        star.resolve_keys(listings_df, {LOCATION: duplicate_locations_df}), "id_loc"
    ) == [3, None]


def test_audit_reports_key_constraint_violations(spark):
    facts_df = table(
        spark,
        "fact_annonces",
        [{"id": 1, "url": "a", "id_loc": 9}] * 3 + [{"id_loc": 1}] * 2,
    )
    locations_df = table(
        spark,
        "dim_localisation",
        [{"id_loc": 1, "ville": "Rabat", "quartier": "Agdal"}] * 2 + [{}],
    )
    audit_df = audit_constraints(
        Star(facts_df, {LOCATION: locations_df}), table(spark, "raw_listings", [])
    )
    assert {
        (row.rule, row.column_name): row.violations
        for row in audit_df.collect()
        if row.violations
    } == {
        **{
            (rule, name): 2 for rule in ("not_null", "unique") for name in ("id", "url")
        },
        ("reference", "id_loc"): 3,
        ("not_null", "id_loc"): 1,
        ("not_null", "ville"): 1,
        ("unique", "id_loc"): 1,
        ("unique", "ville,quartier"): 1,
    }


def test_pages_to_city_prices_matches_reference_sql(spark, data_dir, tmp_path):
    parsed_ads = filter(
        None,
        (
            AdPage(page).listing()
            for page in read_sample_records(data_dir, "detail_pages")
        ),
    )
    raw_listings = [
        {
            **ad,
            "ingest_seq": ad["page_id"],
            "batch_at": BATCH_1.combine(ad["date_scraping"], BATCH_1.time()),
        }
        for ad in parsed_ads
    ]
    empty_star = dict.fromkeys(
        ("fact_annonces", "dim_localisation", "dim_type_bien", "dim_source"), []
    )
    input_dir = write_tables(spark, tmp_path, raw_listings=raw_listings, **empty_star)
    sql = f"WITH {CLEAN_CTE}, {STORED_CTE}, {loading_sql.upsert_cte('clean')} {dashboard_sql.city_prices_sql('loaded')}"
    assert_matches_sql(loading.pages_to_city_prices(spark, data_dir), input_dir, sql)


def test_csv_load_handles_districts_and_formatted_prices(spark, tiny_dir, tmp_path):
    header = "url,source,prix,ville,quartier\n"
    csv_bodies = {
        BATCH_2: "a,portal_a,1 200 000 DH,Fès,\n",
        BATCH_1: "a,agence,5,Rabat,Agdal\n,agence,7,Rabat,\nb,agence\n",
    }
    files = [
        {"file_path": str(ts), "written_at": ts, "csv_text": header + body}
        for ts, body in csv_bodies.items()
    ]
    table_names = ("fact_annonces", "dim_localisation", "dim_type_bien", "dim_source")
    existing_tables = {
        name: read_sample_records(tiny_dir, name) for name in table_names
    }
    input_dir = write_tables(
        spark, tmp_path / "in", landing_files=files, **existing_tables
    )
    report_df = loading.load_landing_files(spark, input_dir, str(tmp_path))
    assert_same_rows(
        report_df.filter("inserted > 0").collect(),
        [("agence", True, 2, 2, 1_200_000.0)],
    )
    loaded_rows = collect_records(
        read_star(spark, str(tmp_path)).listings().filter("url IN ('a', 'b')"), "url"
    )
    assert [(row["ville"], row["quartier"]) for row in loaded_rows] == [
        ("Rabat", "Agdal"),
        ("Inconnu", "Inconnu"),
    ]
