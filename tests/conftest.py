"""Fixtures shared by all tests."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from taxaloom.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    TABLES,
    UNSCALABLE_PLAN_PATTERN,
    get_sample_folder,
    write_source,
)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def written_plans_scale():
    """Assert that no Parquet write, including intermediate tables, has unscalable operators in its physical plan."""
    original_write = DataFrameWriter.parquet

    def check_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        assert not re.findall(
            UNSCALABLE_PLAN_PATTERN,
            writer._df._jdf.queryExecution().executedPlan().toString(),
        )
        original_write(writer, path)

    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(DataFrameWriter, "parquet", check_plan_and_write)
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to the sample tables at a small scale factor."""
    return get_sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Write source tables with nulls, duplicates and edge-case strings, and return their path."""
    return write_source(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Write all source tables with no rows and return their path."""
    return write_source(tmp_path_factory.mktemp("empty"), **dict.fromkeys(TABLES, []))


@pytest.fixture
def store(tmp_path) -> str:
    """Return the path for a new, empty store."""
    return str(tmp_path / "store")


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings: dict[str, object]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, str(value))

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
