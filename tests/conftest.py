"""Shared Spark session and test data fixtures."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from tablewright.session import build_session, small_table
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.scratch import get_scratch_dir
from tests import odd_tables

# Each Hypothesis example runs Spark jobs, so use a small, deterministic set of examples.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")

# The suite runs thousands of jobs that are too short to benefit from the optimising JIT compiler.
TEST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn1g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "10g",
            "spark.driver.extraJavaOptions": TEST_JVM_OPTIONS,
            "spark.buffer.pageSize": "2m",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[Iterable[Sequence], str], DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture
def output(spark: SparkSession, tmp_path: Path) -> OutputFolder:
    return OutputFolder(spark, str(tmp_path / "output"))


@pytest.fixture
def stage_tables(spark: SparkSession) -> Callable[[], list[DataFrame]]:
    """Return a function that lists the staging tables written by this test that still exist."""
    staging_dir = Path(get_scratch_dir(spark), "tablewright")
    existing_paths = set(staging_dir.glob("stage-*"))
    return lambda: [
        spark.read.parquet(str(path))
        for path in set(staging_dir.glob("stage-*")) - existing_paths
    ]


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf: dict[str, str] = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


def _get_test_data_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_test_data_path("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_test_data_path("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of synthetic tables containing edge-case rows."""
    return odd_tables.write(odd_tables.build(), tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def odd_study_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of edge-case tables with enough study records to evaluate a tree model."""
    return odd_tables.write(
        odd_tables.build(n_records=2_500), tmp_path_factory.mktemp("study")
    )


@pytest.fixture(scope="session")
def hollow_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of synthetic tables in which every nullable column is entirely null."""
    return odd_tables.write(
        odd_tables.make_null_filled_tables(), tmp_path_factory.mktemp("hollow")
    )


@pytest.fixture(scope="session", params=["small_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def estimated_dir(request: pytest.FixtureRequest) -> str:
    """Datasets for approximate queries: one large enough to be inexact, one with edge cases."""
    return request.getfixturevalue(request.param)
