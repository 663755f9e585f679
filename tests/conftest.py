"""Fixtures shared by all tests. ``TEST_DATA_DIR`` points to the folder containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tastemap.operators.joins import BROADCAST_SETTING
from tastemap.storage.folders import TableFolder
from tests import samples
from tests.support import session_settings

# Reduce the compilation and bookkeeping overhead that dominates thousands of tiny jobs.
TEST_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.ui.explainMode": "simple",
}


@pytest.fixture(scope="session")
def shared_dir(tmp_path_factory):
    """A temporary folder that simulates the storage shared by a cluster's executors."""
    return str(tmp_path_factory.mktemp("shared"))


@pytest.fixture(scope="session")
def spark(shared_dir):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tastemap-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", shared_dir)
        .config(map=TEST_SPARK_CONF)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data folders sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("awkward"), samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def awkward_files_dir(tmp_path_factory):
    """The edge-case lines as raw text files in both dialects, in a folder named for dialect B."""
    return samples.write_text_files(
        tmp_path_factory.mktemp("files") / "ml-1m", samples.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return samples.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def clones_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("clones"),
        samples.make_duplicate_vector_tables(n_kinds=1),
    )


@pytest.fixture(scope="session")
def two_kinds_dir(tmp_path_factory):
    return samples.write_tables(
        tmp_path_factory.mktemp("two_kinds"),
        samples.make_duplicate_vector_tables(n_kinds=2),
    )


@pytest.fixture
def output(spark, tmp_path):
    return TableFolder(spark, str(tmp_path / "out"))


@pytest.fixture
def nothing_fits_a_broadcast(spark):
    """Disable broadcast joins so that every operator takes its code path for very large tables."""
    with session_settings(
        spark, {BROADCAST_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
