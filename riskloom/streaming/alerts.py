"""Hourly aggregates of the scored stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, when, window, zeroifnull

from riskloom.functions.scores import is_alert
from riskloom.model.fraud_model import FraudModel
from riskloom.operators.events import extract_events
from riskloom.operators.merging import keep_greatest
from riskloom.runtime import cached
from riskloom.schema import SchemaDict, find_column
from riskloom.sources.keyed import Bucketing, KeyedTable
from riskloom.sources.topics import Topic
from riskloom.streaming.job import StreamJob

# A window's event count only increases, so the row with the highest count is the latest.
_HOURLY_ALERTS_SCHEMA: SchemaDict = {
    "window_start": "timestamp_ntz",
    "event_count": "bigint",
    "alerts": "bigint",
    "mean_p_fraud": "double",
    "alert_amount": "double",
}

# Only partial aggregates per hour are shuffled to the state store, so a few partitions suffice at any volume.
_STATE_STORE_CONF = {"spark.sql.shuffle.partitions": "4"}


def get_hourly_alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table maintained by :func:`build_hourly_alert_stream`."""
    return KeyedTable(
        spark, path, _HOURLY_ALERTS_SCHEMA, Bucketing("year(window_start)")
    )


def build_hourly_alert_stream(
    spark: SparkSession, topic: Topic, model: FraudModel, path: str, checkpoint: str
) -> StreamJob:
    """Build a job that aggregates events, alerts and flagged amounts in hourly tumbling windows on ``msg_time``.

    No watermark is set, because late events must always be counted. State grows by one row per hour,
    regardless of event volume.
    """
    amount_col = find_column(model.input_layout, "transactionamt") or "transactionamt"
    model = model.trimmed()
    table = get_hourly_alerts_table(spark, path)
    table.create_if_missing()

    events = extract_events(
        topic.subscribe(spark, checkpoint),
        model.input_layout | {amount_col: "double"},
        model.spellings,
    )
    alert_condition = is_alert(col("p_fraud"))
    hourly_totals = (
        model.score(events, "msg_time", "transactionamt AS amount")
        .groupBy(window("msg_time", "1 hour").start.alias("window_start"))
        .agg(
            count("*").alias("event_count"),
            count_if(alert_condition).alias("alerts"),
            avg("p_fraud").alias("mean_p_fraud"),
            zeroifnull(F.sum(when(alert_condition, col("amount")))).alias(
                "alert_amount"
            ),
        )
    )

    def upsert(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            table.merge(batch_df, keep_greatest)

    return StreamJob(
        spark,
        hourly_totals.writeStream.outputMode("update").foreachBatch(upsert),
        checkpoint,
        _STATE_STORE_CONF,
    )
