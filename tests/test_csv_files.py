"""Tests for reading and writing CSV. All files are synthetic, and some are deliberately malformed."""

import csv
import io
import os
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from darlake.plans import backfills, listings, listings_sql, loading
from darlake.schema import AMENITY_FLAGS, RAW_LISTING_SCHEMA
from darlake.sources import csv_files
from darlake.sources.csv_folders import read_landing_folder
from tests.brute_force import parse_csv_records, decimal, cast_record
from tests.support import (
    BATCH_1,
    BATCH_2,
    assert_same_rows,
    column,
    listing,
    collect_records,
    run_duckdb_query,
    read_sample_records,
    table,
    write_tables,
)


@pytest.fixture(scope="module")
def delivered(data_dir):
    """Return each landing file paired with its parsed records, numbered from 1."""
    files = read_sample_records(data_dir, "landing_files")
    return [
        (file, list(enumerate(parse_csv_records(file["csv_text"]), start=1)))
        for file in files
    ]


def make_csv_file_record(text, path="a.csv", source="portal_a", day=1):
    return {
        "file_path": path,
        "source": source,
        "written_at": datetime(2024, 6, day),
        "csv_text": text,
    }


def test_typed_records_match_brute_force(spark, data_dir, delivered):
    expected = [
        (file["file_path"], record_no, *cast_record(row).values())
        for file, rows in delivered
        for record_no, row in rows
    ]
    assert_same_rows(listings.read_landing_files(spark, data_dir).collect(), expected)


def test_streaming_ingest_totals_match_brute_force(spark, data_dir, delivered):
    expected = []
    for file, rows in delivered:
        typed_rows = [cast_record(row) for _, row in rows]
        prices = [row["prix"] for row in typed_rows if row["prix"] is not None]
        urls = {row["url"] for row in typed_rows} - {None}
        if rows:
            expected.append(
                (
                    file["file_path"],
                    len(rows),
                    len(prices),
                    sum(prices) if prices else None,
                    len(urls),
                )
            )
    assert_same_rows(backfills.stream_ingest_files(spark, data_dir).collect(), expected)


def test_staged_records_match_brute_force(spark, data_dir, delivered):
    surrogate_keys = {
        (name, *list(dim_row.values())[1:]): next(iter(dim_row.values()))
        for name in ("dim_localisation", "dim_type_bien", "dim_source")
        for dim_row in read_sample_records(data_dir, name)
    }
    expected = []
    for file, rows in delivered:
        for record_no, row in rows:
            price = decimal(re.sub("[^0-9.]", "", row["prix"] or ""))
            surface = decimal(row.get("surface_m2"), "[+-]?")
            flags = [
                int(decimal(row.get(flag), "[+-]?") or 0) for flag in AMENITY_FLAGS
            ]
            city, district, source = (
                row.get(name) or "Inconnu" for name in ("ville", "quartier", "source")
            )
            property_type = row["type_bien"] or "Appartement"
            natural_keys = [
                ("dim_localisation", city, district),
                ("dim_type_bien", property_type),
                ("dim_source", source),
            ]
            measures = (price, None if (surface or 0) > 50_000 else surface, *flags)
            dim_values = (
                city,
                district,
                property_type,
                source,
                *map(surrogate_keys.get, natural_keys),
            )
            expected.append(
                (file["file_path"], record_no, row["url"], *measures, *dim_values)
            )
    assert_same_rows(loading.stage_files_for_load(spark, data_dir).collect(), expected)


def test_latest_files_are_cleaned_as_single_raw_batch(
    spark, data_dir, delivered, tmp_path
):
    sorted_files = sorted(
        delivered, key=lambda entry: (entry[0]["written_at"], entry[0]["file_path"])
    )
    latest_files = {
        file["source"]: (file["file_path"], rows) for file, rows in sorted_files
    }
    records = [
        (path, record_no, cast_record(row))
        for _, (path, rows) in sorted(latest_files.items())
        for record_no, row in rows
    ]
    raw_rows = [
        {**row, "ingest_seq": seq, "batch_at": BATCH_1, "source": "any"}
        for seq, (_, _, row) in enumerate(records)
    ]
    cleaned_rows = run_duckdb_query(
        write_tables(spark, tmp_path, raw_listings=raw_rows),
        listings_sql.COMBINE_LISTINGS,
    )
    expected = [
        (*records[seq][:2], ad_id, records[seq][2]["source"], *rest)
        for seq, _, ad_id, _, *rest in cleaned_rows
    ]
    assert_same_rows(listings.combine_latest_files(spark, data_dir).collect(), expected)


def test_empty_latest_file_supersedes_older_files_and_logs_warning(
    spark, tmp_path, caplog
):
    valid_csv = "titre,ville,prix,surface_m2\nT,Rabat,900000,90\nU,Agadir,,80\nV,Agadir,800000,70\n"
    files = [
        make_csv_file_record(valid_csv, "z.csv"),
        make_csv_file_record("", "a.csv", day=2),
        make_csv_file_record(valid_csv, "b.csv", "portal_b"),
    ]
    snapshot_df = listings.combine_latest_files(
        spark, write_tables(spark, tmp_path, landing_files=files), str(tmp_path)
    )
    assert {row.file_path for row in snapshot_df.collect()} == {"b.csv"}
    assert "portal_a" in caplog.text and "portal_b" not in caplog.text
    part_files = sorted(tmp_path.glob("latest_snapshot/*.csv"))
    assert [
        row["titre"]
        for path in part_files
        for row in parse_csv_records(path.read_text())
    ] == ["V", "U", "T"]


def test_handles_invalid_values_missing_columns_and_short_records(spark):
    text = (
        '\ufeffextra,"prix",parking,date_scraping,titre\r\n'
        'x,-5.5,1.9,2024-02-29,"a ""b"",\r\n\\"\r\n'
        "\r\n"
        'x,12d,oui,2023-02-29,5" de long\n'
        'x,"N/A",99999999999,2024-6-1\n'
    )
    files_df = table(
        spark,
        "landing_files",
        [
            make_csv_file_record(text),
            make_csv_file_record("", "empty.csv"),
            make_csv_file_record("prix\n", "header.csv"),
        ],
    )
    rows = collect_records(csv_files.parse_typed_records(files_df), "record_no")
    assert [
        (
            row["record_no"],
            row["prix"],
            row["parking"],
            row["date_scraping"],
            row["titre"],
        )
        for row in rows
    ] == [
        (1, -5.5, 1, date(2024, 2, 29), 'a "b",\r\n\\'),
        (2, None, None, None, '5" de long'),
        (3, None, None, None, None),
    ]
    assert {(row["surface_m2"], row["jardin"], row["ville"]) for row in rows} == {
        (0, 0, "")
    }


def test_long_field_is_not_truncated(spark):
    files_df = table(
        spark,
        "landing_files",
        [make_csv_file_record('titre\n"' + 'a""\n' * 200_000 + '"')],
    )
    assert csv_files.parse_typed_records(files_df).first().titre == 'a"\n' * 200_000


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(*[st.text(' ,"\\\r\naé🏡', max_size=6)] * 2), min_size=20, max_size=40
    )
)
def test_csv_writer_output_round_trips(spark, rows):
    buffer = io.StringIO(newline="")
    csv.writer(buffer).writerows([("titre", "ville"), *rows])
    files_df = table(spark, "landing_files", [make_csv_file_record(buffer.getvalue())])
    parsed_rows = collect_records(
        csv_files.parse_text_records(files_df, {"titre": None, "ville": None}),
        "record_no",
    )
    assert [(row["titre"] or "", row["ville"] or "") for row in parsed_rows] == rows


def test_raw_batch_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        '"',
        '""',
        "\\",
        '\\"',
        ",",
        " ",
        "\t x ",
        "\n",
        "\r",
        "a\r\nb",
        "\ufeffx",
        "#x",
        "null",
        "N/A",
        "فاس🏡",
    ]
    rows = [
        listing(seq, titre=text, description=text, source="a/b=c")
        for seq, text in enumerate(texts)
    ]
    rows.append(
        listing(
            99,
            batch_at=datetime(2024, 6, 1, 1, 2, 3, 456789),
            prix=1e300,
            titre=None,
            date_scraping=None,
        )
    )
    csv_files.write_raw_batches(table(spark, "raw_listings", rows), str(tmp_path))
    expected = [[row[name] for name in RAW_LISTING_SCHEMA] for row in rows]
    assert_same_rows(
        csv_files.read_raw_batches(spark, str(tmp_path)).collect(), expected
    )


def test_rewriting_batch_overwrites_only_its_partition(spark, tmp_path):
    initial_rows = [
        listing(1),
        listing(2, source="portal_b"),
        listing(3, batch_at=BATCH_2),
    ]
    for rows in (initial_rows, [listing(4)], []):
        csv_files.write_raw_batches(table(spark, "raw_listings", rows), str(tmp_path))
    assert column(csv_files.read_raw_batches(spark, str(tmp_path)), "ingest_seq") == [
        2,
        3,
        4,
    ]


def test_landing_folder_is_read_in_landing_table_format(spark, tmp_path):
    (tmp_path / "portal_a").mkdir()
    for name, mtime in (("old", 2_000), ("zold", 1_000), ("new", 3_000)):
        path = tmp_path / "portal_a" / f"{name}.csv"
        path.write_text(f"titre\n{name}\n", encoding="utf-8-sig")
        os.utime(path, (mtime, mtime))
    latest_df = csv_files.get_latest_files(read_landing_folder(spark, str(tmp_path)))
    assert [
        (row.file_source, row.titre)
        for row in csv_files.parse_typed_records(latest_df).collect()
    ] == [("portal_a", "new")]
