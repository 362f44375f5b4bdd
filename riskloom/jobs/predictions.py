"""Write batch predictions and backfill scores missed during outages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.model.fraud_model import FraudModel
from riskloom.operators.history import get_latest_predictions
from riskloom.operators.joins import attach_identity
from riskloom.operators.merging import fill_score_gaps, keep_existing
from riskloom.operators.skew import clear_known_partitioning
from riskloom.runtime import checkpoint_dataframe, spread
from riskloom.schema import KEY
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.manifests import build_prediction_schema
from riskloom.sources.sinks import AppendTable


def append_predictions(
    scored: DataFrame, model: FraudModel, table: AppendTable, load_id: str | None = None
) -> None:
    """Append the output of ``model.score_with_features``, creating the table or evolving its schema as needed."""
    table.make_room(build_prediction_schema(model.encoder.layout))
    table.append(scored, load_id)


def get_latest_score_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the table of each payment's latest score and backfill outcome (inserted, repaired or kept)."""
    return KeyedTable(
        spark, path, {KEY: "bigint", "p_fraud": "double", "outcome": "string"}
    )


def store_latest_scores(history: DataFrame, table: KeyedTable) -> None:
    """Insert the latest score from an append-only history for each payment not yet in the table."""
    latest_scores = get_latest_predictions(history).select(
        KEY, "p_fraud", lit("kept").alias("outcome")
    )
    table.merge(checkpoint_dataframe(latest_scores), keep_existing)


def backfill_scores(
    transactions: DataFrame, identities: DataFrame, model: FraudModel, table: KeyedTable
) -> None:
    """Upsert the highest score from ``model`` for each payment that has no score in the table.

    Only those payments are merged, so buckets with no missing scores are not rewritten.
    """
    scored = model.score(attach_identity(spread(transactions), identities), KEY).select(
        KEY, "p_fraud"
    )
    max_scores = (
        clear_known_partitioning(scored)
        .groupBy(KEY)
        .agg(F.max("p_fraud").alias("p_fraud"))
    )
    missing_scores = max_scores.join(
        table.read().filter(col("p_fraud").isNotNull()), KEY, "left_anti"
    )
    table.merge(checkpoint_dataframe(missing_scores), fill_score_gaps)
