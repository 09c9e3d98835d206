import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from darlake.session import build_session
from tests.support import CLUSTER_LIKE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        # The optimising JIT compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_on_a_cluster(spark):
    for name, value in CLUSTER_LIKE_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in CLUSTER_LIKE_CONF:
        spark.conf.unset(name)


@pytest.fixture(scope="module")
def background():
    """Provide a thread pool to run jobs concurrently. Jobs on small tables are mostly idle, so this saves minutes."""
    pool = ThreadPoolExecutor(6)
    yield pool
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
