"""Shared fixtures for the Spark session and input datasets."""

import os
from pathlib import Path

import pytest

from lotledger.session import ARROW_BATCH_BYTES, build_session
from lotledger.sources.revisions import read_versioned_table
from lotledger.sources.snapshots import read_snapshot
from tests.awkward import generate_edge_case_rows
from tests.support import Tables, tuples


def pytest_addoption(parser):
    parser.addoption(
        "--sample", default="sf0.01", help="the folder in TEST_DATA_DIR to run on"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample(request):
    """Return the generated sample tables."""
    return Tables(
        Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("sample", "sf0.01")
    )


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    """Return small tables of edge-case rows."""
    return Tables.write(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    """Return empty input tables."""
    return Tables.write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def land(tmp_path_factory):
    """Return a function that writes rows to a new input directory and returns its path."""
    return lambda **rows: Tables.write(tmp_path_factory.mktemp("input"), **rows).folder


@pytest.fixture
def kept(spark, out):
    """Return a function that reads columns from a snapshot table written by the job."""
    return lambda name, *columns: tuples(
        read_snapshot(spark, f"{out}/{name}"), *columns
    )


@pytest.fixture
def revised(spark, out):
    """Return a function that reads columns from a versioned table the job updates by key."""
    return lambda name, *columns: tuples(
        read_versioned_table(spark, f"{out}/{name}"), *columns
    )


@pytest.fixture
def batch_sizes(spark, monkeypatch, tmp_path):
    """Return a function that lists the size in bytes of each ``mapInArrow`` input batch.

    Unsets the session's Arrow batch size so the test starts with no explicit value.
    """
    log_path = tmp_path / "batch_sizes"
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow

    def log_batch_size(batch):
        with log_path.open("a") as log_file:
            log_file.write(f"{batch.nbytes}\n")
        return batch

    def spy_map_in_arrow(df, func, schema):
        return map_in_arrow(
            df, lambda batches: func(map(log_batch_size, batches)), schema
        )

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    spark.conf.unset(ARROW_BATCH_BYTES)
    return lambda: list(map(int, log_path.read_text().split()))
