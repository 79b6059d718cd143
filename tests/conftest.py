import os
from pathlib import Path

import pytest

from gapwright.session import build_session
from gapwright.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.stops import CrashInjector
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_dir = tmp_path_factory.mktemp("spark")
    java_options = (
        f"-XX:+UseParallelGC -Xmn512m -Dderby.stream.error.file={spark_dir}/derby.log"
    )
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": java_options,
            # Results must not depend on the session time zone, so test in one that observes DST.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample(data_root):
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def inputs(spark, tmp_path_factory):
    """Return a factory that writes lists of rows to an input folder; omitted tables are empty."""
    return lambda **tables: write_inputs(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def stopper(monkeypatch):
    return CrashInjector(monkeypatch)
