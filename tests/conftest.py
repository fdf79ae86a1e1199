"""Shared fixtures, including the Spark session and the analysis of the sample tables."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import hypothesis
import pytest

from calmroads.plans.workspace import Workspace
from calmroads.plans.zones import Analysis
from calmroads.queries import get_queries_by_name
from calmroads.runtime import build_session
from calmroads.sources.tables import read_layers

pytest.register_assert_rewrite("tests.comparing")
# Disable timing checks, which would only measure the load Spark puts on the machine.
hypothesis.settings.register_profile(
    "repeatable",
    deadline=None,
    derandomize=True,
    suppress_health_check=[hypothesis.HealthCheck.too_slow],
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # Results must not depend on the session's time zone.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def start_query(spark):
    """Yield a memoized function that submits a query on a data directory and returns a future of its Arrow table.

    The tables are small, so several queries can run concurrently.
    """
    pool = ThreadPoolExecutor(4)
    yield cache(
        lambda name, sf_dir: pool.submit(
            lambda: get_queries_by_name()[name](spark, sf_dir).toArrow()
        )
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="session")
def layers(spark, data_dir):
    return read_layers(spark, data_dir)


@pytest.fixture(scope="session")
def analysis(layers):
    return Analysis.of(layers)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "work space"))
