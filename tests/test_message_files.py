"""Tests that reads of a few message files span many tasks. Payloads are synthetic hashes, which compress poorly."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, md5, spark_partition_id

from riskloom.sources.replay import Replay
from riskloom.sources.topics import FolderTopic

MESSAGE_COUNT = 24_000


@pytest.fixture
def messages(spark):
    value_expr = "concat_ws('', transform(sequence(1, 8), part -> sha2(concat(id, ':', part), 512)))"
    return spark.range(MESSAGE_COUNT, numPartitions=1).selectExpr(
        "binary('3') AS msg_key", f"binary({value_expr}) AS msg_value"
    )


def assert_balanced_across_tasks(messages_df):
    digests_df = messages_df.select(
        spark_partition_id().alias("task"),
        "msg_offset",
        md5("msg_value").alias("digest"),
    )
    counts = digests_df.agg(
        count("*"), count_distinct("msg_offset"), count_distinct("digest")
    ).first()
    assert tuple(counts) == (MESSAGE_COUNT,) * 3
    assert (
        digests_df.groupBy("task").count().agg(F.max("count")).first()[0]
        < MESSAGE_COUNT / 3
    )


def test_topic_written_by_single_task_is_read_in_parallel(spark, messages, tmp_path):
    topic = FolderTopic(str(tmp_path))
    topic.publish(messages)
    assert_balanced_across_tasks(topic.read(spark))


def test_replay_batch_written_by_single_task_is_read_in_parallel(spark, messages):
    replay = Replay(messages, lit(1))
    replay.deliver(1)
    assert_balanced_across_tasks(FolderTopic(replay.inbox).read(spark))
