"""Publish payments for the scoring stream."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from riskloom.jobs.ingest import Feed, load_typed_feed
from riskloom.operators.messages import to_messages
from riskloom.runtime import scratch_dir
from riskloom.schema import KEY, normalize_column_case
from riskloom.sources.files import Folder, compute_delivery_id
from riskloom.sources.sinks import FolderTable
from riskloom.sources.tables import is_table_path
from riskloom.sources.topics import Topic


def publish_payments(
    df: DataFrame, topic: Topic, key: str = KEY, delivery_id: str | None = None
) -> None:
    """Publish each row as a keyed JSON message."""
    topic.publish(to_messages(df, key), delivery_id)


def publish_feed(spark: SparkSession, feed: Feed, topic: Topic, state_dir: str) -> None:
    """Publish a Parquet table, or the valid rows of CSV files of any schema, with numbers as JSON numbers.

    ``state_dir`` holds the ``rejects`` table of malformed lines and a completion marker for each
    delivery fully published to a topic. Republishing the same files to that topic is a no-op.
    """
    delivery_id = compute_delivery_id(spark, feed.path)

    def publish() -> dict[str, str]:
        with scratch_dir(spark, "publish") as staging_dir:
            if is_table_path(feed.path):
                source_df = spark.read.parquet(feed.path)
                df = source_df.toDF(
                    *normalize_column_case(source_df.columns, feed.types)
                )
            else:
                df = load_typed_feed(
                    spark, feed, FolderTable(spark, f"{state_dir}/rejects"), staging_dir
                )
            publish_payments(df, topic, feed.key, delivery_id)
        return {"files": feed.path, "topic": topic.address}

    marker = f"{delivery_id}-{sha256(topic.address.encode()).hexdigest()[:16]}.json"
    Folder(spark, f"{state_dir}/receipts").remember(marker, publish)
