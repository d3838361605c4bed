"""Tests for checkpoint directory resolution, materialization and concurrent actions."""

from unittest.mock import MagicMock

import pytest

from quarterdeck.runtime import map_concurrently, materialize, get_checkpoint_dir
from quarterdeck.sources.files import has_data


def mock_cluster_session(checkpoint_dir: str | None) -> MagicMock:
    session = MagicMock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared")
    get_checkpoint_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_cluster_session(None))


def test_materialized_dataframe_survives_source_overwrite(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/source")
    materialized_df = materialize(spark.read.parquet(f"{tmp_path}/source"))
    spark.range(0).write.parquet(f"{tmp_path}/source", "overwrite")
    assert materialized_df.count() == 3 and has_data(spark, get_checkpoint_dir(spark))


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert map_concurrently(spark, lambda n: 6 // n, [1, 2, 3]) == [6, 3, 2]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 6 // n, [1, 0])
