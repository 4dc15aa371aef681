"""Shared Spark session and dataset fixtures."""

import os
from dataclasses import dataclass

import pytest
from pyspark.sql import SparkSession

from geodispatch.session import MAX_GROUP_ROWS, MIN_SLICE_ROWS, REGION_EDGES
from tests.awkward import write_edge_case_tables
from tests.comparison import normalize_table, collect_rows, run_sql, run_reference_query

# On tiny tables, the optimizing JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@dataclass(frozen=True)
class Tables:
    """A test data directory and the Spark session used to read it."""

    spark: SparkSession
    folder: str

    def run(self, query) -> list[dict]:
        return collect_rows(query(self.spark, self.folder))

    def stated(self, query_name: str) -> list[dict]:
        return run_reference_query(self.folder, query_name)

    def raw(self, table_name: str) -> list[dict]:
        return normalize_table(
            run_sql(self.folder, f"SELECT * FROM {table_name}")
        ).to_pylist()


def pytest_generate_tests(metafunc):
    """Parametrize ``tables`` by dataset. Set ``TEST_TABLES`` to use other subdirectories of ``TEST_DATA_DIR``."""
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            os.environ.get("TEST_TABLES", "awkward,sf0.001").split(","),
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "4")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that forces the large-table code paths on tiny inputs and uses a non-UTC time zone."""
    session = spark.newSession()
    session.conf.set(MIN_SLICE_ROWS, "5")
    session.conf.set(MAX_GROUP_ROWS, "12")
    session.conf.set(REGION_EDGES, "60")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def tables(request, spark, strained_spark, awkward):
    if request.param == "awkward":
        return Tables(strained_spark, awkward)
    return Tables(spark, f"{request.getfixturevalue('data_root')}/{request.param}")
