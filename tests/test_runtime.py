"""Tests for the shared directory and the guards that restrict small-data optimizations to small inputs."""

from unittest.mock import Mock

import pytest

from riskloom.runtime import (
    INPUT_TASKS,
    broadcast_if_small,
    make_unique_path,
    session_settings,
    get_shared_dir,
    spread,
)
from riskloom.sources.tables import collect_at_most
from tests.support import get_physical_plan


def make_mock_session(master, settings):
    return Mock(
        conf=settings,
        sparkContext=Mock(master=master, **{"getCheckpointDir.return_value": None}),
    )


def test_shared_dir_uses_configured_checkpoint_dir(spark):
    assert make_unique_path(spark, "job").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/job-"
    )
    cluster_session = make_mock_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_dir(cluster_session) == "hdfs:///shared"
    cluster_session.sparkContext.setCheckpointDir.assert_called_once_with(
        "hdfs:///shared"
    )


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(
            make_mock_session("yarn", {"spark.sql.warehouse.dir": "file:/warehouse"})
        )
    assert get_shared_dir(
        make_mock_session("yarn", {"spark.sql.warehouse.dir": "hdfs://nn/w"})
    ).startswith("hdfs://nn/w/")
    assert get_shared_dir(make_mock_session("local[2]", {}))


def test_inputs_are_repartitioned_only_when_configured(spark):
    df = spark.range(100, numPartitions=1)
    assert spread(df) is df
    with session_settings(spark, {INPUT_TASKS: "5"}):
        assert spread(df).rdd.getNumPartitions() == 5


@pytest.mark.parametrize(
    ("limit", "join"), [(10, "BroadcastHashJoin"), (9, "SortMergeJoin")]
)
def test_broadcasts_only_within_row_limit(spark, limit, join):
    assert join in get_physical_plan(
        spark.range(10**9).join(broadcast_if_small(spark.range(10), limit), "id")
    )


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_at_most(spark.range(4), 3, "rows")
