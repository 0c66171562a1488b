"""Shared fixtures for the local Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from flowprep.models.trees import TreeEnsemble
from flowprep.runtime import build_session
from flowprep.sources.folders import Folder
from tests.odd_tables import write_empty_tables, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.python.unix.domain.socket.dir": "/tmp",
        "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    }
    with build_session("flowprep tests", "local[*]", spark_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def plain_tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_root / "sf0.001", folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_tables(data_root, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_root / "sf0.001", folder)
    return str(folder)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture
def folder(spark, tmp_path):
    return Folder(spark, str(tmp_path / "folder"))


@pytest.fixture
def steps(monkeypatch):
    """Record the number of tree traversal steps for each ``TreeEnsemble._descend`` call in this process."""
    step_counts = []
    original_descend = TreeEnsemble._descend

    def descend_spy(ensemble, columns, rows, nodes, levels):
        step_counts.append(nodes.size * levels)
        return original_descend(ensemble, columns, rows, nodes, levels)

    monkeypatch.setattr(TreeEnsemble, "_descend", descend_spy)
    return step_counts
