"""End-to-end pipeline from a raw CSV delivery to the prediction table."""

from pyspark.sql import SparkSession

from riskloom.jobs.ingest import Feed, merge_feeds
from riskloom.jobs.publish import publish_feed
from riskloom.model.fraud_model import FraudModel
from riskloom.sources.files import Folder, compute_delivery_id
from riskloom.sources.sinks import AppendTable, FolderTable
from riskloom.sources.topics import FolderTopic
from riskloom.streaming.scoring import build_scoring_stream


def score_delivery(
    spark: SparkSession,
    identity_path: str,
    transaction_path: str,
    model: FraudModel,
    predictions: AppendTable,
    work_dir: str,
) -> None:
    """Join the two feeds, publish the joined rows and score them as a stream.

    Each stage reads the previous stage's output from ``work_dir``, which must be specific to this delivery.
    Completed stages are recorded there, so a rerun resumes the job without writing duplicates.
    """
    topic = FolderTopic(f"{work_dir}/topic")
    paths = (identity_path, transaction_path)
    marker = (
        f"merged-{'-'.join(compute_delivery_id(spark, path) for path in paths)}.json"
    )
    Folder(spark, work_dir).remember(
        marker,
        lambda: merge_feeds(spark, *paths, f"{work_dir}/merged", model.key).columns,
    )
    publish_feed(
        spark,
        Feed(f"{work_dir}/merged", model.key, model.message_layout),
        topic,
        f"{work_dir}/publishing",
    )
    rejects = FolderTable(spark, f"{work_dir}/rejected_messages")
    build_scoring_stream(
        spark, topic, model, predictions, rejects, f"{work_dir}/progress"
    ).drain()
