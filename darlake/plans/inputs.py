"""Input loading and setup helpers shared across jobs."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from darlake.errors import MissingInputError, TooFewRowsError
from darlake.models.forest_store import ForestStore
from darlake.models.preparation import Preparation, prepare
from darlake.operators.cleaning import clean_listings
from darlake.operators.features import engineer_features
from darlake.operators.star import Dimension
from darlake.session import scratch_folder, stage
from darlake.sources.snapshots import latest_snapshot
from darlake.sources.tables import read_table
from darlake.sources.warehouse import Warehouse, read_star

logger = logging.getLogger(__name__)


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if set, otherwise a new directory in the shared scratch space."""
    return out_dir or scratch_folder(spark)


def clean_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean listings from all raw batches, evaluated lazily."""
    return clean_listings(read_table(spark, data_dir, "raw_listings"))


def build_engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the engineered features for all clean listings with a price, evaluated lazily."""
    return engineer_features(clean_rows(spark, data_dir))


def prepare_datasets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> Preparation:
    """Preprocess all raw listings for training and save the output under ``out_dir/features``."""
    return prepare(
        stage(build_engineered_features(spark, data_dir)),
        f"{resolve_output_dir(spark, out_dir)}/features",
    )


def train_from_scratch(
    spark: SparkSession,
    data_dir: str,
    store: ForestStore,
    key: str = "",
    clean: DataFrame | None = None,
) -> int:
    """Train the store's random forest from scratch on all raw listings and return the run ID.

    If the output of ``clean_rows`` is already materialized, pass it as ``clean`` to avoid recomputing it.
    """
    report = store.train(
        engineer_features(clean_rows(spark, data_dir) if clean is None else clean),
        key=key,
    )
    if not report["trained"]:
        raise TooFewRowsError(report["reason"])
    return report["run_id"]


def load_snapshot(
    spark: SparkSession, root: str, warehouse: Warehouse, batch: datetime | None = None
) -> dict:
    """Upsert the saved snapshot for ``batch`` (default: latest) and return ``rows_loaded`` and ``total_facts``.

    If the snapshot is missing or empty, log a warning and leave the warehouse unchanged.
    """
    try:
        snapshot = latest_snapshot(spark, root, batch)
        rows_loaded = snapshot.count()
    except MissingInputError:
        rows_loaded = 0
    if rows_loaded:
        previous_count, inserted = warehouse.insertions(warehouse.load(snapshot))
        total_facts = previous_count + inserted.count()
    else:
        logger.warning(
            "Nothing is loaded: the snapshot in %s is missing or empty.", root
        )
        total_facts = warehouse.read().facts.count()
    logger.info(
        "Loaded %d listings; the warehouse holds %d facts.", rows_loaded, total_facts
    )
    return {"rows_loaded": rows_loaded, "total_facts": total_facts}


def read_stored_listings(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> DataFrame:
    """Read the fact table and join only the given dimensions."""
    return read_star(spark, data_dir, dimensions).listings()


def read_stored_listings_as_doubles(
    spark: SparkSession, data_dir: str, *dimensions: Dimension
) -> DataFrame:
    """Return the result of ``read_stored_listings`` with price and surface area cast to double for statistics."""
    double_columns = {
        name: F.col(name).cast("double") for name in ("prix", "surface_m2")
    }
    return read_stored_listings(spark, data_dir, *dimensions).withColumns(
        double_columns
    )
