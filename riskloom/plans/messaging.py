"""Queries that serialize, publish, parse and validate JSON messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.functions.missing import filled_fields
from riskloom.jobs.ingest import Feed
from riskloom.jobs.publish import publish_feed, publish_payments
from riskloom.operators.columnwise import union_all
from riskloom.operators.events import (
    REJECT_SCHEMA,
    extract_events,
    profile_field_quality,
    flatten,
    is_valid_event,
    parse_messages,
    find_unknown_fields,
    clear_accepted_payloads,
)
from riskloom.operators.messages import (
    describe_messages,
    count_by_message_key,
    summarize_json_types,
    to_payloads,
)
from riskloom.operators.validation import find_delivery_mismatches
from riskloom.plans.dataset import Dataset
from riskloom.runtime import map_concurrently, make_unique_path, spread
from riskloom.schema import KEY
from riskloom.sources.tables import write_wide_table
from riskloom.sources.topics import FolderTopic


def encode_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each training identity row as a JSON message payload."""
    return to_payloads(spread(Dataset(spark, data_dir).table("train_identity")))


def message_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of new payments across the eleven message keys."""
    return count_by_message_key(Dataset(spark, data_dir).table("test_transaction"))


def publish_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish new payments joined with identity data to a file-backed topic and summarize the delivered messages."""
    topic = FolderTopic(make_unique_path(spark, "topic"))
    publish_payments(Dataset(spark, data_dir).joined("test"), topic)
    output_fields = {
        KEY: "bigint",
        "transactionamt": "double",
        "card1": "bigint",
        "deviceinfo": "string",
    }
    return describe_messages(topic.read(spark), output_fields)


def publish_untyped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each CSV feed with inferred types and count the integer, double, string and null fields per message."""
    feeds = Dataset(spark, data_dir).csv_feeds()
    folder = make_unique_path(spark, "untyped")

    def publish_and_summarize(feed: str) -> DataFrame:
        topic = FolderTopic(f"{folder}/{feed}/topic")
        publish_feed(spark, Feed(feeds[feed]), topic, f"{folder}/{feed}")
        return summarize_json_types(topic.read(spark)).select(
            lit(feed).alias("feed"), "*"
        )

    return union_all(map_concurrently(spark, publish_and_summarize, feeds).values())


def parse_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Parse archived messages once into a table of typed events and rejects, and return the events' main columns."""
    dataset = Dataset(spark, data_dir)
    folder = folder or make_unique_path(spark, "events")
    schema = dataset.encoder().layout
    parsed_df = clear_accepted_payloads(
        parse_messages(spread(dataset.messages()), schema)
    )
    flat_df = flatten(parsed_df, *REJECT_SCHEMA).select(
        "*", filled_fields(schema), is_valid_event().alias("is_event")
    )
    events_df = write_wide_table(
        flat_df, folder, "messages", partition_by="is_event"
    ).filter("is_event")
    output_cols = (
        KEY,
        "transactiondt",
        "transactionamt",
        "card1",
        "c1",
        "productcd",
        "deviceinfo",
    )
    return events_df.select(
        "msg_partition", "msg_offset", *output_cols, "filled_fields"
    )


def event_field_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid values, empty values and type mismatches for each event field."""
    dataset = Dataset(spark, data_dir)
    return profile_field_quality(spread(dataset.messages()), dataset.encoder().layout)


def unknown_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payload fields that are silently dropped because they are not in the event schema."""
    dataset = Dataset(spark, data_dir)
    return find_unknown_fields(spread(dataset.messages()), dataset.encoder().layout)


def reconcile_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic against the joined input and return missing, duplicate or unexpected payments."""
    dataset = Dataset(spark, data_dir)
    return find_delivery_mismatches(
        *dataset.inputs("test"), extract_events(spread(dataset.messages()), {})
    )
