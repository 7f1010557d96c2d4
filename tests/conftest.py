import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from answerpace.session import session_settings
from answerpace.sources.scratch import own_scratch
from tests.awkward_site import generate_edge_case_tables
from tests.sites import write_site


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Shared SparkSession; uses a time zone with DST to expose time-zone-dependent results."""
    session = (
        SparkSession.builder.master("local[*]")
        .appName("answerpace-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    with own_scratch(session):
        yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Path to a generated site dataset of about 8,000 posts."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to a small synthetic site dataset with nulls, duplicates, ties and malformed lines."""
    return write_site(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Path to a site dataset whose tables are all empty."""
    return write_site(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark):
    """Simulate large-table plans by disabling auto-broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def parquet_writes(monkeypatch):
    """Record the DataFrames written as Parquet during a test, in write order."""
    written_dfs = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **options):
        written_dfs.append(writer._df)
        original_write(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return written_dfs
