"""Merge strategies for tables whose first column is a unique key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from riskloom.schema import KEY


def keep_greatest(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert by keeping the greatest row per key, comparing the non-key columns in schema order."""
    key, *value_cols = current.columns
    combined_df = current.unionByName(updates.select(current.columns))
    return (
        combined_df.groupBy(key)
        .agg(F.max(struct(*value_cols)).alias("winner"))
        .select(key, "winner.*")
    )


def fill_score_gaps(current: DataFrame, scores: DataFrame) -> DataFrame:
    """Insert new payments and backfill null ``p_fraud`` values from ``scores``, recording the ``outcome``.

    Rows that already have a score are unchanged, so the merge is idempotent.
    """
    joined_df = current.join(
        scores.select(KEY, col("p_fraud").alias("new_score")), KEY, "full"
    )
    outcome = (
        when(col("outcome").isNull(), "inserted")
        .when(col("p_fraud").isNull() & col("new_score").isNotNull(), "repaired")
        .otherwise(col("outcome"))
    )
    return joined_df.select(
        KEY, coalesce("p_fraud", "new_score").alias("p_fraud"), outcome.alias("outcome")
    )


def keep_existing(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Insert rows with new keys and leave existing rows unchanged."""
    return current.unionByName(updates.join(current, current.columns[0], "left_anti"))
