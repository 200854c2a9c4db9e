import os

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session with task retries and a time zone far from UTC, to expose time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Pacific/Chatham")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "8g")
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the sample tables at the scales sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of small tables full of edge cases."""
    return awkward_data.write_tables(
        tmp_path_factory.mktemp("awkward"), awkward_data.make_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a directory with the same tables as `awkward_dir`, all empty except for the models and stop words."""
    reference_tables = ("model_catalog", "model_nodes", "stop_words")
    tables = {
        name: table if name in reference_tables else table.slice(0, 0)
        for name, table in awkward_data.make_tables().items()
    }
    return awkward_data.write_tables(tmp_path_factory.mktemp("empty"), tables)
