"""Tests for the CLI and Spark session helpers."""

from types import SimpleNamespace

import pytest

from darlake.cli import JOBS, main
from darlake.plans import dashboard_sql
from darlake.plans.inputs_sql import STORED_CTE
from darlake.session import scratch_folder, get_shared_dir
from darlake.sources.csv_files import get_latest_files
from darlake.sources.tables import read_table
from tests.support import assert_matches_sql, column, get_executed_plan, listing, table


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS) and all(
        line.endswith(".") for line in lines
    )


def test_run_writes_result_to_parquet(spark, tiny_dir, tmp_path):
    main(["run", "price_bands", "--data", tiny_dir, "--result", f"{tmp_path}/bands"])
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/bands"), tiny_dir, dashboard_sql.PRICE_BANDS
    )


def test_sql_command_queries_warehouse(spark, tiny_dir, tmp_path):
    query = "SELECT ville, source, count(*) AS nb, max(prix) AS top FROM {} GROUP BY ville, source"
    main(
        [
            "sql",
            query.format("annonces"),
            "--data",
            tiny_dir,
            "--result",
            f"{tmp_path}/answer",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/answer"),
        tiny_dir,
        f"WITH {STORED_CTE} {query.format('stored')}",
    )


def test_imported_csv_files_are_readable_by_file_jobs(spark, tmp_path, capsys):
    (tmp_path / "raw" / "portal_b").mkdir(parents=True)
    (tmp_path / "raw" / "portal_b" / "batch.csv").write_text(
        "titre,ville,surface_m2\nRiad,Essaouira,120\n"
    )
    for _ in range(2):
        main(
            ["import-csv", "--files", f"{tmp_path}/raw", "--data", f"{tmp_path}/tables"]
        )
    files_df = read_table(spark, f"{tmp_path}/tables", "landing_files")
    assert files_df.count() == 1 and "EqualTo(file_path," in get_executed_plan(
        get_latest_files(files_df)
    )
    main(
        [
            "run",
            "combine_latest_files",
            "--data",
            f"{tmp_path}/tables",
            "--out",
            f"{tmp_path}/out",
        ]
    )
    assert "Essaouira" in capsys.readouterr().out


def test_watch_train_score_load_and_compact_end_to_end(spark, tmp_path, capsys):
    listings = [
        listing(seq, surface_m2=50.0 + seq, prix=1e4 * (50 + seq)) for seq in range(30)
    ]
    table(spark, "raw_listings", listings).write.parquet(f"{tmp_path}/landing/first")
    out_args = ["--out", f"{tmp_path}/lake"]
    main(["load", *out_args])
    main(
        [
            "watch",
            "--landing",
            f"{tmp_path}/landing",
            "--once",
            "--depth",
            "1",
            *out_args,
        ]
    )
    main(["train", "--depth", "2", "--result", f"{tmp_path}/runs", *out_args])
    main(["score", "--result", f"{tmp_path}/scores", *out_args])
    main(["load", "--batch", "2001-01-01", *out_args])
    main(["compact", *out_args])

    assert column(
        spark.read.parquet(f"{tmp_path}/runs"), "n_trees", order="run_id"
    ) == [100, 100]
    scores = spark.read.parquet(f"{tmp_path}/scores").collect()
    assert len(scores) == 30 and all(
        abs(row.prix_predit / row.prix - 1) < 0.2 for row in scores
    )
    assert capsys.readouterr().out.splitlines() == [
        "Loaded 0 listings; the warehouse holds 0 facts.",
        "Loaded 30 listings; the warehouse holds 30 facts.",
    ]


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["train", "--out"], "no clean snapshot"),
        (["run", "price_bands", "--data"], "fact_annonces.parquet does not"),
    ],
)
def test_missing_input_exits_with_a_message(spark, tmp_path, capsys, command, message):
    with pytest.raises(SystemExit, match="1"):
        main([*command, str(tmp_path)])
    assert message in capsys.readouterr().err


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)
