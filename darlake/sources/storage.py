"""Hadoop FileSystem helpers for HDFS, object store and local paths."""

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.exists(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    child_paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.listStatus(hadoop_path)
    )
    if not len(child_paths):
        return []
    # Fetching the paths as a single "{path,path}" string takes one Py4J call instead of three per path.
    joined_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(child_paths)[
        1:-1
    ]
    return sorted(
        f",{joined_paths}".split(f",{child_paths[0].toString().rpartition('/')[0]}/")[
            1:
        ]
    )


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it exists."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    file_system.create(hadoop_path, False).close()


def publish_dir(spark: SparkSession, source_dir: str, target_dir: str) -> None:
    """Publish a fully written directory by renaming it, so readers see all of its files or none."""
    file_system, source_path = _get_fs_and_path(spark, source_dir)
    if exists(spark, target_dir) or not file_system.rename(
        source_path, _get_fs_and_path(spark, target_dir)[1]
    ):
        raise OSError(f"Could not publish {source_dir} as {target_dir}.")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
