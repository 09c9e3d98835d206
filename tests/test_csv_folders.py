"""Tests for splitting large CSV files into chunks. All files are synthetic, and most are deliberately malformed."""

import random

from pyspark.sql import functions as F

from darlake.sources.csv_files import get_latest_files, parse_text_records
from darlake.sources.csv_folders import read_landing_folder

COLUMNS = {"titre": None, "ville": None}


def land(root, name, text):
    (root / "portal_a").mkdir(exist_ok=True)
    (root / "portal_a" / name).write_bytes(text.encode())


def test_chunked_read_matches_whole_file_read_regardless_of_quoting(
    spark, as_on_a_cluster, tmp_path, request
):
    rng = random.Random(0)
    tokens = ["é", "b", ",", '"', '"', '""', "\n", "\n", "\r\n", "\r"]
    for index in range(30):
        prefix = rng.choice(["", "\ufeff", "\n" * 20])
        land(
            tmp_path,
            f"{index} + 100%.csv",
            f"{prefix}ville,titre\n{''.join(rng.choices(tokens, k=20 * index))}\n",
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))

    whole_files_df = read_landing_folder(spark, str(tmp_path))
    chunks_df = read_landing_folder(
        spark, str(tmp_path), whole_file_bytes=100, lines_per_piece=3
    )
    paths = {row.file_path for row in whole_files_df.collect()}
    assert (
        paths == {f"file:{tmp_path}/portal_a/{index} + 100%.csv" for index in range(30)}
        and chunks_df.count() > 300
    )
    assert sorted(parse_text_records(chunks_df, COLUMNS).collect()) == sorted(
        parse_text_records(whole_files_df, COLUMNS).collect()
    )


def test_multiline_csv_splits_into_small_chunks_treated_as_one_file(spark, tmp_path):
    land(
        tmp_path,
        "large.csv",
        "titre,ville\n"
        + "\n".join(f'"Riad\n{record_no}",Rabat' for record_no in range(1, 5001)),
    )
    chunks_df = get_latest_files(
        read_landing_folder(
            spark, str(tmp_path), whole_file_bytes=1000, lines_per_piece=20
        )
    )
    assert chunks_df.agg(F.max(F.length("csv_text"))).first()[0] < 5000
    rows = (
        parse_text_records(chunks_df, COLUMNS)
        .select("record_no", "file_source", *COLUMNS)
        .collect()
    )
    assert sorted(rows) == [
        (record_no, "portal_a", f"Riad\n{record_no}", "Rabat")
        for record_no in range(1, 5001)
    ]


def test_empty_folder_returns_no_rows(spark, tmp_path):
    assert read_landing_folder(spark, str(tmp_path)).isEmpty()
