"""Command-line interface. Run ``python -m darlake``, or pass ``darlake/__main__.py`` to spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from darlake.errors import MissingInputError, TooFewRowsError
from darlake.models.forest_store import DEPTH, ForestStore
from darlake.models.selection import load_best_model
from darlake.operators.features import engineer_features
from darlake.operators.joins import lookup_join
from darlake.plans import (
    backfills,
    dashboard,
    exploration,
    listings,
    loading,
    pages,
    preparation,
    tracking,
    training,
)
from darlake.plans.inputs import load_snapshot
from darlake.session import build_session
from darlake.sources.csv_folders import read_landing_folder
from darlake.sources.snapshots import latest_snapshot
from darlake.sources.tables import read_parquet_dirs, table_path
from darlake.sources.warehouse import (
    Warehouse,
    read_star,
    register_views,
    warehouse_path,
)
from darlake.streaming.landing import INTERVAL, Feed
from darlake.streaming.production import ProductionJob

_COMPACTION_INTERVAL_SECONDS = 24 * 60 * 60

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        pages,
        listings,
        loading,
        dashboard,
        exploration,
        preparation,
        training,
        tracking,
        backfills,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Spark configuration comes from spark-submit or spark-defaults.conf."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in JOBS.items():
            print(f"{name:<28}{_get_doc_summary(job)}")
        return
    if (
        options.command == "run"
        and options.out
        and "out_dir" not in inspect.signature(JOBS[options.job]).parameters
    ):
        parser.error(
            f"{options.job} writes no tables of its own; use --result to save what it returns"
        )
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        options.action(build_session(), options)
    except (MissingInputError, TooFewRowsError) as error:
        parser.exit(1, f"darlake: {error}\n")


def _run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job on a folder of tables."""
    job_kwargs = {"out_dir": options.out} if options.out else {}
    _write_or_show(JOBS[options.job](spark, options.data, **job_kwargs), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL query on the four star schema tables or the denormalized view 'annonces'."""
    register_views(read_star(spark, options.data))
    _write_or_show(spark.sql(options.query), options)


def _import_csv(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append CSV files, one sub-folder per portal, to the landing_files table, skipping paths already ingested."""
    landing_path = table_path(options.data, "landing_files")
    ingested_df = read_parquet_dirs(spark, {"file_path": "string"}, landing_path)
    new_files_df = lookup_join(
        read_landing_folder(spark, options.files),
        ingested_df,
        ["file_path"],
        "left_anti",
    )
    new_files_df.write.parquet(landing_path, "append")


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train the forest on the latest clean snapshot."""
    store = ForestStore(spark, f"{options.out}/model", depth=options.depth)
    store.train(
        engineer_features(latest_snapshot(spark, f"{options.out}/snapshots")),
        options.incremental,
    )
    _write_or_show(
        store.reports().drop("steps", "epoch_log").orderBy("run_id", ascending=False),
        options,
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Predict a price for each listing in the latest clean snapshot using a saved model."""
    if options.best:
        _, model = load_best_model(spark, f"{options.out}/leaderboard")
    else:
        model = ForestStore(spark, f"{options.out}/model").load()
    scored_df = model.score(latest_snapshot(spark, f"{options.out}/snapshots"))
    _write_or_show(
        scored_df.select("url", "ville", "prix", "known_city", "prix_predit"), options
    )


def _watch(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run the production streaming job on a landing folder of raw listings."""
    initial_tables = read_star(spark, options.data) if options.data else None
    job = ProductionJob(spark, options.out, initial_tables, depth=options.depth)
    feed = Feed(
        options.landing,
        f"{options.out}/checkpoint",
        None if options.once else options.every,
    )
    query = job.start(feed)
    while not query.awaitTermination(_COMPACTION_INTERVAL_SECONDS):
        job.warehouse.compact()


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Upsert an existing clean snapshot into the warehouse."""
    warehouse = Warehouse(
        spark,
        warehouse_path(options.out),
        read_star(spark, options.data) if options.data else None,
    )
    report = load_snapshot(spark, f"{options.out}/snapshots", warehouse, options.batch)
    print(
        f"Loaded {report['rows_loaded']} listings; the warehouse holds {report['total_facts']} facts."
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact recent loads into the warehouse's blocks to keep reads fast."""
    Warehouse(spark, warehouse_path(options.out)).compact()


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.result:
        df.write.parquet(options.result)
    else:
        df.show(options.rows, truncate=40)


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).partition("\n")[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="darlake", description="Property-listing analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that 'run' accepts.")

    def add_command(
        name: str, action: Callable, returns_rows: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=_get_doc_summary(action), description=_get_doc_summary(action)
        )
        subparser.set_defaults(action=action)
        if returns_rows:
            subparser.add_argument(
                "--result",
                help="save all result rows to this new Parquet folder instead of printing",
            )
            subparser.add_argument(
                "--rows", type=int, default=20, help="how many result rows to print"
            )
        return subparser

    run = add_command("run", _run, returns_rows=True)
    run.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name from 'darlake list'"
    )
    run.add_argument("--data", required=True, help="folder of input tables")
    run.add_argument(
        "--out", help="folder for the tables, models and reports that the job writes"
    )

    sql = add_command("sql", _sql, returns_rows=True)
    sql.add_argument("query", help="a SELECT statement")
    sql.add_argument(
        "--data",
        required=True,
        help="folder of star tables, or the output folder of a load",
    )

    import_csv = add_command("import-csv", _import_csv)
    import_csv.add_argument("--files", required=True, help="folder of PORTAL/*.csv")
    import_csv.add_argument(
        "--data", required=True, help="folder of tables to add the table to"
    )

    train = add_command("train", _train, returns_rows=True)
    train.add_argument(
        "--out",
        required=True,
        help="folder that holds the snapshots and receives the model",
    )
    train.add_argument(
        "--incremental",
        action="store_true",
        help="keep the saved trees and add to them",
    )

    score = add_command("score", _score, returns_rows=True)
    score.add_argument(
        "--out", required=True, help="folder that holds the snapshots and the model"
    )
    score.add_argument(
        "--best",
        action="store_true",
        help="use the leaderboard's winner instead of the forest",
    )

    watch = add_command("watch", _watch)
    watch.add_argument(
        "--landing",
        required=True,
        help="folder in which deliveries of raw listings appear",
    )
    watch.add_argument(
        "--out", required=True, help="folder for everything the job maintains"
    )
    watch.add_argument(
        "--data", help="folder of star tables to start the warehouse from"
    )
    watch.add_argument(
        "--every", default=INTERVAL, help="time between rounds (default: %(default)s)"
    )
    watch.add_argument(
        "--once", action="store_true", help="process what has landed, then stop"
    )

    for training_parser in (train, watch):
        training_parser.add_argument(
            "--depth",
            type=int,
            default=DEPTH,
            help="depth of new trees (default: %(default)s)",
        )

    load = add_command("load", _load)
    load.add_argument(
        "--out", required=True, help="folder that holds the snapshots and the warehouse"
    )
    load.add_argument(
        "--data", help="folder of star tables to start the warehouse from"
    )
    load.add_argument(
        "--batch",
        type=datetime.fromisoformat,
        help="time of the snapshot (default: the newest)",
    )

    add_command("compact", _compact).add_argument(
        "--out", required=True, help="folder that holds the warehouse"
    )
    return parser
