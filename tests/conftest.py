"""Shared fixtures: a session-scoped SparkSession, the sample tables and temporary output directories."""

from __future__ import annotations

import os

import hypothesis
import pytest
from pyspark import cloudpickle

import tests
from scanfold.session import build_session
from scanfold.sources.corpus import FolderCorpus
from scanfold.sources.tree import FileTree
from scanfold.sources.workspace import Workspace
from tests.odd_tables import write_edge_case_tables
from tests.settings import LARGE_SCALE_CONF, changed_settings

cloudpickle.register_pickle_by_value(tests)
hypothesis.settings.register_profile("no deadline", deadline=None, database=None)
hypothesis.settings.load_profile("no deadline")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        # Tests run many short jobs, for which the JVM's optimising compiler never pays off.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
            "-Djdk.lang.Process.launchMechanism=VFORK"
        ),
        # Without its native library, Hadoop spawns a process for every file it creates, including checksum files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_session("local[4, 2]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def as_at_scale(spark):
    with changed_settings(spark, LARGE_SCALE_CONF):
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(directory, seed=1)
    return str(directory)


@pytest.fixture(params=["sample", "odd"])
def data_dir(request):
    """Run a test on the sample tables with the default config, then on the edge-case tables with the large-scale one."""
    if request.param == "odd":
        request.getfixturevalue("as_at_scale")
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "work space"))


@pytest.fixture
def root(tmp_path):
    directory = tmp_path / "tree"
    directory.mkdir()
    return directory


@pytest.fixture
def corpus(spark, root):
    return FolderCorpus(FileTree(spark, str(root)))
