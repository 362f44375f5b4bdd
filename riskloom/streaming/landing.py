"""Streaming jobs that land raw messages or quarantine invalid ones."""

from pyspark.sql import SparkSession

from riskloom.sources.sinks import AppendTable
from riskloom.sources.topics import Topic
from riskloom.streaming.job import StreamJob
from riskloom.streaming.routing import route_events


def build_landing_stream(
    spark: SparkSession, topic: Topic, path: str, checkpoint: str
) -> StreamJob:
    """Build a job that writes every raw message to Parquet under ``path`` exactly once."""
    messages = topic.subscribe(spark, checkpoint)
    return StreamJob(
        spark, messages.writeStream.format("parquet").option("path", path), checkpoint
    )


def build_quarantine_stream(
    spark: SparkSession, topic: Topic, rejects: AppendTable, checkpoint: str
) -> StreamJob:
    """Build a job that appends each invalid message to ``rejects`` once. Valid events are left to other jobs."""
    return route_events(
        spark, topic, {}, lambda events, load_id: None, rejects, checkpoint
    )
