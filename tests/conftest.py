import os
from pathlib import Path

import pytest

from stockwarden import build_session
from tests.support import (
    STRESS_SPARK_CONF,
    collect_job_metrics,
    create_isolated_session,
    write_source,
)


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.codegen.cache.maxEntries": "3000",
        # On tables this small, the optimising JIT compiler (C2) costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def harsh_spark(spark):
    return create_isolated_session(spark, STRESS_SPARK_CONF)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_source(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def make_source(tmp_path_factory):
    return lambda **tables: write_source(tmp_path_factory.mktemp("source"), **tables)


@pytest.fixture
def work_of(spark, tmp_path_factory):
    return lambda action: collect_job_metrics(
        spark, tmp_path_factory.mktemp("events"), action
    )


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")
