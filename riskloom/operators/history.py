"""Query the append-only prediction history, which can contain duplicate payments and scoring failures."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    count_if,
    desc,
    get,
    isnull,
    lit,
    nanvl,
    row_number,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.functions.scores import is_alert, prediction, extract_fraud_score
from riskloom.operators.labels import labelled
from riskloom.operators.skew import balanced_lookup, detect_hot_keys
from riskloom.schema import KEY


def _score_date() -> Column:
    return col("scored_at").cast("date").alias("score_date")


def join_scores_with_labels(
    history_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Return distinct ``(transactionid, model_tag, p_fraud, label)`` rows for scored, labelled payments.

    Both sides are deduplicated before the join to prevent fan-out, and payments with very many
    distinct scores are salted to mitigate skew.
    """
    scores_df = history_df.select(
        KEY, "model_tag", extract_fraud_score().alias("p_fraud")
    ).filter(col("p_fraud").isNotNull())
    labels_df = labelled(transactions_df).select(KEY, "label").distinct()
    return balanced_lookup(
        scores_df.distinct(),
        labels_df,
        [KEY],
        ["model_tag", "p_fraud"],
        hot=detect_hot_keys(history_df),
    )


def get_first_rows_by_key(history_df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows ordered by key, score and prediction, numbered from 1.

    Each task retains only its local top ``limit`` rows.
    """
    sort_cols = [asc_nulls_last(name) for name in (KEY, "p_fraud", "prediction")]
    top_df = (
        history_df.select(KEY, "prediction", get("probability", 1).alias("p_fraud"))
        .orderBy(*sort_cols)
        .limit(limit)
    )
    return top_df.select(
        row_number().over(Window.orderBy(*sort_cols)).alias("row_no"), "*"
    )


def get_latest_predictions(history_df: DataFrame) -> DataFrame:
    """Return the latest scored record for each payment, or its latest failure if it was never scored.

    Ties are broken by highest score, then by greatest model tag.
    """
    score = extract_fraud_score()
    precedence = struct(
        score.isNotNull().alias("scored"),
        "scored_at",
        score.alias("p_fraud"),
        "model_tag",
    )
    latest_df = history_df.groupBy(KEY).agg(
        F.max(precedence).alias("current"), count("*").alias("stored_rows")
    )
    return latest_df.select(
        KEY,
        "current.model_tag",
        "current.scored_at",
        prediction(col("current.p_fraud")).alias("prediction"),
        "current.p_fraud",
        "stored_rows",
    )


def aggregate_daily_alerts(history_df: DataFrame) -> DataFrame:
    """Aggregate volume, failures and alerts per day and model, counting each payment once at its highest score."""
    payments_df = history_df.groupBy(_score_date(), "model_tag", KEY).agg(
        count("*").alias("stored_rows"), F.max(extract_fraud_score()).alias("p_fraud")
    )
    scored_count = count("p_fraud")
    alert_count = count_if(is_alert(col("p_fraud")))
    return payments_df.groupBy("score_date", "model_tag").agg(
        F.sum("stored_rows").alias("stored_rows"),
        scored_count.alias("scored"),
        (count("*") - scored_count).alias("failed"),
        alert_count.alias("alerts"),
        try_divide(alert_count, scored_count).alias("alert_rate"),
        avg("p_fraud").alias("mean_score"),
    )


def get_top_daily_alerts(history_df: DataFrame, limit: int) -> DataFrame:
    """Return each day's highest-scoring alerts. Spark applies the rank limit in each task before the shuffle."""
    grouped_alerts = history_df.filter(is_alert(extract_fraud_score())).groupBy(
        _score_date(), KEY
    )
    daily_rank = row_number().over(
        Window.partitionBy("score_date").orderBy(desc("p_fraud"), KEY)
    )
    ranked_df = grouped_alerts.agg(
        F.max(extract_fraud_score()).alias("p_fraud")
    ).withColumn("queue_no", daily_rank)
    return ranked_df.filter(col("queue_no") <= limit).select(
        "score_date", "queue_no", KEY, "p_fraud"
    )


def aggregate_card_risk(history_df: DataFrame, transactions_df: DataFrame) -> DataFrame:
    """Aggregate payments, alerts and flagged amounts per card. Partial aggregation limits skew from hot cards."""
    amount = zeroifnull(F.max(nanvl("transactionamt", lit(None)))).alias("amount")
    payments_df = (
        transactions_df.filter(col("card1").isNotNull())
        .groupBy(KEY, "card1")
        .agg(amount)
    )
    scores_df = history_df.groupBy(KEY).agg(
        F.max(extract_fraud_score()).alias("p_fraud")
    )
    is_flagged = is_alert(col("p_fraud"))
    return (
        balanced_lookup(
            payments_df,
            scores_df,
            [KEY],
            ["card1"],
            "left",
            detect_hot_keys(transactions_df),
        )
        .groupBy("card1")
        .agg(
            count("*").alias("payments"),
            count("p_fraud").alias("scored"),
            count_if(is_flagged).alias("alerts"),
            F.sum(when(is_flagged, col("amount")).otherwise(0.0)).alias("alert_amount"),
            F.max("p_fraud").alias("max_score"),
        )
    )


def aggregate_partition_totals(
    predictions_df: DataFrame, rejects_df: DataFrame
) -> DataFrame:
    """Summarize a scoring stream's output per topic partition, for reconciliation with the topic after a failure."""
    scores_df = predictions_df.select(
        "msg_partition", "msg_offset", extract_fraud_score().alias("p_fraud")
    )
    stored_df = scores_df.unionByName(
        rejects_df.select("msg_partition", "msg_offset", "reason"),
        allowMissingColumns=True,
    )
    return stored_df.groupBy("msg_partition").agg(
        count_if(isnull("reason")).alias("stored_rows"),
        count("reason").alias("rejected_rows"),
        count_if(is_alert(col("p_fraud"))).alias("alerts"),
        zeroifnull(F.sum("p_fraud")).alias("p_fraud_sum"),
        F.max("msg_offset").alias("last_offset"),
    )
