"""Batch queries that generate, read and maintain predictions."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, get, hour, to_date, zeroifnull

from riskloom.functions.scores import extract_fraud_score
from riskloom.jobs.maintenance import maintain_table
from riskloom.jobs.predictions import (
    backfill_scores,
    get_latest_score_table,
    store_latest_scores,
)
from riskloom.model.diagnostics import alert_reasons
from riskloom.operators.events import extract_events
from riskloom.operators.history import get_latest_predictions, get_first_rows_by_key
from riskloom.plans.dataset import Dataset
from riskloom.runtime import make_unique_path, get_shared_dir, spread
from riskloom.schema import KEY, SCORED_AT
from riskloom.sources.catalogs import register_parquet
from riskloom.sources.sinks import SCORE_DATE, FolderTable
from riskloom.sources.tables import create_small_dataframe, table_path, write_table

_HOURS_PER_LOAD = 6


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all new payments with the deployed model."""
    dataset = Dataset(spark, data_dir)
    scored_df = dataset.model().score(dataset.joined("test"), KEY)
    return scored_df.selectExpr(
        KEY, "margin", "1 - p_fraud AS p_normal", "p_fraud", "prediction"
    )


def explain_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increased each flagged event's fraud score, for analyst review."""
    dataset = Dataset(spark, data_dir)
    model = dataset.model().trimmed()
    events_df = extract_events(
        spread(dataset.messages()), model.input_layout, model.spellings
    )
    reasons_df = alert_reasons(model, events_df, ["msg_partition", "msg_offset", KEY])
    return reasons_df.select(
        "msg_partition", "msg_offset", "reason_no", KEY, "column_name", "contribution"
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the stored predictions as an external table and read them through the catalog."""
    path = table_path(data_dir, "score_history")
    table_name = (
        f"riskloom.score_history_{hashlib.sha256(path.encode()).hexdigest()[:12]}"
    )
    register_parquet(spark, table_name, path, f"{get_shared_dir(spark)}/riskloom.db")
    p_normal = get("probability", 0).alias("p_normal")
    p_fraud = get("probability", 1).alias("p_fraud")
    return spark.table(table_name).select(
        KEY, "prediction", p_normal, p_fraud, "model_tag", "scored_at"
    )


def preview_rows(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return the first ``count`` stored predictions, ordered by key."""
    return get_first_rows_by_key(Dataset(spark, data_dir).history(), count)


def compact_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the append-only prediction history to one current row per payment and write it sorted by key."""
    latest_df = get_latest_predictions(Dataset(spark, data_dir).history())
    return write_table(
        latest_df.orderBy(KEY), make_unique_path(spark, "compacted"), "predictions"
    )


def backfill_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score payments that have no prediction because of outages or failed writes, and upsert the results."""
    dataset = Dataset(spark, data_dir)
    table = get_latest_score_table(spark, make_unique_path(spark, "backfill"))
    store_latest_scores(dataset.history(), table)
    backfill_scores(*dataset.inputs("test"), dataset.model(), table)
    return table.read()


def maintain_prediction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load predictions in four batches, compact closed daily partitions, archive old ones, and return daily totals."""
    history_df = Dataset(spark, data_dir).history()
    folder = make_unique_path(spark, "maintained")
    live = FolderTable(spark, f"{folder}/live")
    archive = FolderTable(spark, f"{folder}/archive")
    live.create_if_missing(dict(history_df.dtypes))
    for start_hour in range(0, 24, _HOURS_PER_LOAD):
        batch_df = history_df.filter(
            hour(SCORED_AT).between(start_hour, start_hour + _HOURS_PER_LOAD - 1)
        )
        live.append(
            batch_df.withColumn("day", to_date(SCORED_AT)).hint("rebalance", "day"),
            f"from-hour-{start_hour}",
        )

    schema = "score_date date, state string, files_before int, files_after int"
    report_df = create_small_dataframe(spark, maintain_table(live, archive), schema)
    totals_df = (
        live.read()
        .union(archive.read())
        .groupBy(SCORE_DATE)
        .agg(
            F.count("*").alias("stored_rows"),
            count_distinct(KEY).alias("payments"),
            zeroifnull(F.sum(extract_fraud_score())).alias("score_sum"),
        )
    )
    return report_df.join(totals_df, SCORE_DATE).select(
        SCORE_DATE, "state", *totals_df.columns[1:], "files_before", "files_after"
    )
