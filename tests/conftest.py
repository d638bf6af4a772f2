import os

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import write_tables
from tonewire.learning.classifiers import Models
from tonewire.learning.store import ModelTables
from tonewire.sources.tables import Tables

# On small tables, the JVM's optimising compiler costs more time than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tonewire-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Use a time zone with daylight saving to expose unintended timestamp conversions.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(small_dir, tmp_path_factory) -> str:
    """Return a directory containing the smallest tables with edge-case rows added."""
    return write_tables(small_dir, tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def saved_models(spark, small_dir) -> Models:
    return ModelTables(Tables(spark, small_dir)).load()


@pytest.fixture
def set_option(spark):
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
