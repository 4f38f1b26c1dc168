from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from searchtrail.session import local_session, settings
from tests.awkward_tables import generate_edge_case_tables, write_tables
from tests.support import NO_BROADCAST_CONF

# The tests run thousands of tiny jobs, so planning and startup overhead dominate the runtime.
TEST_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "3",
    "spark.default.parallelism": "3",
    "spark.sql.codegen.cache.maxEntries": "5000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = local_session(
        cores=os.cpu_count(), memory="4g", overrides=TEST_SPARK_CONF
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def without_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins to exercise the code paths for large dimension tables."""
    with settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    tables_dir = str(tmp_path_factory.mktemp("tables"))
    write_tables(tables_dir, generate_edge_case_tables(seed=1))
    return tables_dir


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path)
