"""SparkSession setup, shared scratch space and execution helpers used by all jobs."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from darlake.schema import Schema, to_ddl

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if it requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams checkpoint every micro-batch; let Spark delete unreferenced checkpoint files.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
}

MAX_CONCURRENT_JOBS = 10


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. If ``master`` is omitted, spark-submit sets it."""
    builder = SparkSession.builder.appName("darlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and urlparse(configured_dir).path not in (current_dir or ""):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local(spark):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="darlake-"))
    return f"{configured_dir or sc.getCheckpointDir()}/darlake-{sc.applicationId}"


def scratch_folder(spark: SparkSession) -> str:
    """Return a new unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a reliable checkpoint, which survives executor loss."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet and read it back.

    Prefer this to ``materialize`` when multiple passes over a wide DataFrame benefit from column pruning.
    """
    spark = frame.sparkSession
    path = path or scratch_folder(spark)
    frame.write.mode("overwrite").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``stage`` function for long-running jobs, backed by a scratch directory that is deleted on exit."""
    staging_dir = scratch_folder(spark)
    try:
        yield lambda frame: stage(frame, f"{staging_dir}/{uuid.uuid4().hex}")
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def ensure_parallelism(frame: DataFrame) -> DataFrame:
    """Ensure a batch DataFrame has at least one partition per core for CPU-heavy work, shuffling only if needed."""
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    if frame.isStreaming or frame.rdd.getNumPartitions() >= num_cores:
        return frame
    return frame.repartition(num_cores)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as fitted statistics, without a Python worker."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int = MAX_CONCURRENT_JOBS
) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
