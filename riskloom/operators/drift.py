"""Measure drift between new payments and a model's training data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, log, try_divide, when

from riskloom.functions.scores import SCORE_BUCKETS, score_bucket
from riskloom.operators.categories import count_categories
from riskloom.operators.columnwise import union_all
from riskloom.operators.profiling import summarize_numeric_features


def compare_numeric_features(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compare each numeric feature's missing rate and mean, with the mean shift in training standard deviations."""

    def summarize_period(df: DataFrame, period: str) -> DataFrame:
        missing_rate = try_divide(col("row_count") - col("value_count"), "row_count")
        stats_df = summarize_numeric_features(df).select(
            "column_name", missing_rate, "mean", "stddev"
        )
        return stats_df.toDF(
            "column_name", f"{period}_missing", f"{period}_mean", f"{period}_stddev"
        )

    mean_shift = try_divide(col("test_mean") - col("train_mean"), "train_stddev").alias(
        "mean_shift"
    )
    joined_df = summarize_period(train_df, "train").join(
        summarize_period(test_df, "test"), "column_name"
    )
    return joined_df.select(
        "column_name",
        "train_missing",
        "test_missing",
        "train_mean",
        "test_mean",
        mean_shift,
    )


def compare_categorical_features(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compute each categorical feature's cardinality per period and its ``moved_share``.

    ``moved_share`` is the total variation distance, from 0 to 1: the fraction of rows that would have
    to change category for the distributions to match. It is null if either period has no rows.
    """
    periods = {"train": train_df, "test": test_df}
    counts_df = union_all(
        count_categories(df, null_as_unknown=True).withColumn("period", lit(name))
        for name, df in periods.items()
    )
    period_counts = [
        F.sum(when(col("period") == name, col("row_count")).otherwise(0))
        for name in periods
    ]
    totals_df = (
        counts_df.groupBy("column_name")
        .agg(*period_counts)
        .toDF("column_name", "train_total", "test_total")
    )
    categories_df = (
        counts_df.groupBy("column_name", "category")
        .agg(*period_counts)
        .toDF("column_name", "category", *periods)
    )
    share_diff = F.abs(
        try_divide("test", "test_total") - try_divide("train", "train_total")
    )
    # The totals have one row per feature, so they are safe to broadcast.
    by_feature = categories_df.join(broadcast(totals_df), "column_name").groupBy(
        "column_name"
    )
    return by_feature.agg(
        *[count_if(col(name) > 0).alias(f"{name}_categories") for name in periods],
        (F.sum(share_diff) / 2).alias("moved_share"),
    )


def compare_score_distributions(scored_df: DataFrame) -> DataFrame:
    """Compute a ten-bucket ``p_fraud`` histogram per ``period`` (``train`` and ``test``) and the ``psi`` between them.

    Bucket shares use add-one smoothing, so the population stability index is always finite.
    """
    all_buckets_df = scored_df.sparkSession.range(
        SCORE_BUCKETS, numPartitions=1
    ).select("id", lit(None))
    bucketed_df = scored_df.select(
        score_bucket(col("p_fraud")).alias("bucket"), "period"
    ).union(all_buckets_df)
    counts_df = bucketed_df.groupBy(col("bucket").cast("int").alias("bucket")).agg(
        *[
            count_if(col("period") == period).alias(f"{period}_rows")
            for period in ("train", "test")
        ]
    )
    all_buckets_window = Window.partitionBy()
    share_exprs = {
        f"{period}_share": (col(f"{period}_rows") + 1)
        / (F.sum(f"{period}_rows").over(all_buckets_window) + SCORE_BUCKETS)
        for period in ("train", "test")
    }
    train_share, test_share = map(col, share_exprs)
    return counts_df.withColumns(share_exprs).withColumn(
        "psi",
        F.sum((test_share - train_share) * log(test_share / train_share)).over(
            all_buckets_window
        ),
    )


def find_unseen_categories(df: DataFrame, known_df: DataFrame) -> DataFrame:
    """Return the row count and share of each ``(column_name, category)`` in ``df`` that is not in ``known_df``."""
    counts_df = count_categories(df, null_as_unknown=True)
    totals_df = counts_df.groupBy("column_name").agg(F.sum("row_count").alias("total"))
    unseen_df = counts_df.join(known_df, ["column_name", "category"], "left_anti")
    # The totals have one row per feature, so they are safe to broadcast.
    return unseen_df.join(broadcast(totals_df), "column_name").selectExpr(
        "column_name", "category", "row_count", "row_count / total AS row_share"
    )
