import os
from pathlib import Path

import pyarrow as pa
import pytest

from tests.brute_force.landing import Landing
from tests.odd_landing import EdgeCaseTables, write_landing
from twinframe import build_session, parse_documents

_RECORD_SCHEMA = pa.schema({"record_id": pa.int64(), "doc": pa.string()})


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run many short jobs, which are fastest with the JVM's C1 JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
        ),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Allow executors to import the fake transports from the tests package.
        "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_tables():
    return EdgeCaseTables(seed=1).build()


@pytest.fixture(scope="session")
def odd(odd_tables, tmp_path_factory):
    return Landing(write_landing(tmp_path_factory.mktemp("odd"), odd_tables))


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the realistic test dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def estate(data_dir):
    """Return four weeks of landing data for a realistic estate."""
    return Landing(data_dir)


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that parses JSON strings into a DataFrame with zero-based record IDs."""

    def create_documents(*texts):
        arrow_table = pa.table(
            {"record_id": range(len(texts)), "doc": texts}, schema=_RECORD_SCHEMA
        )
        return parse_documents(spark.createDataFrame(arrow_table))

    return create_documents


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
