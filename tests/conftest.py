"""Shared fixtures for the Spark session, test datasets and small DataFrames."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import partial

import pytest
from pyspark.sql import DataFrame, SparkSession

from quarterdeck.operators.skew import (
    MAX_BROADCAST_BYTES_SETTING,
    MIN_SLICE_ROWS_SETTING,
)
from quarterdeck.runtime import small_table
from quarterdeck.session import build_session
from tests import panels

_TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    # Tests run thousands of short jobs, so the C2 JIT compiler costs more time than it saves.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.log.level": "ERROR",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session("local[*]", _TEST_SETTINGS)


@pytest.fixture(scope="session")
def tiny_data() -> str:
    """Return the path to a dataset with 5 stocks."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_data() -> str:
    """Return the path to a dataset with 50 stocks, enough for top-20 lists to differ."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_data() -> str:
    """Return the path to a dataset with 500 stocks, enough to train models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from rows and a schema."""
    return partial(small_table, spark)


@pytest.fixture(scope="session")
def panel(table) -> DataFrame:
    """Return a synthetic panel with a known signal."""
    return table(panels.make_synthetic_panel_rows(), panels.SCHEMA)


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def plans(spark, configure, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that is collected, checkpointed or written."""
    configure("spark.sql.maxMetadataStringLength", "10000")
    captured_plans = []
    dataframe_cls = type(spark.range(0))

    def capture_plan(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args, **kwargs):
            captured_plans.append(df._jdf.queryExecution().executedPlan().toString())
            return action(df, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(dataframe_cls, "collect", capture_plan(dataframe_cls.collect))
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", capture_plan(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(capture_plan(dataframe_cls.write.fget))
    )
    return captured_plans


@pytest.fixture
def as_if_large(configure) -> None:
    """Force the large-table code paths (sliced groups and shuffle joins) on small inputs."""
    configure(MIN_SLICE_ROWS_SETTING, "8")
    configure(MAX_BROADCAST_BYTES_SETTING, "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
