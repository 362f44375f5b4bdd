"""Detect serving skew by comparing each message's features with the source row for the same payment."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, md5

from riskloom.functions.scores import is_alert
from riskloom.functions.sql import array_sql, collection_literal_sql, quote
from riskloom.model.fraud_model import FraudModel
from riskloom.operators.skew import skew_aware_join, clear_known_partitioning
from riskloom.runtime import checkpoint_dataframe
from riskloom.schema import KEY

_MESSAGE_POSITION_COLUMNS = ("msg_partition", "msg_offset")


def compare_with_sources(
    model: FraudModel, events: DataFrame, sources: DataFrame
) -> DataFrame:
    """Return the features whose encoded values differ, and both scores, for each event with a source row.

    If several source rows match, the closest is used: fewest changed features, then by their names,
    then lowest score. Both sides are deduplicated first, so duplicates cannot fan out in the join.
    """
    feature_names = sorted(model.encoder.layout)
    vector_sql = f"{array_sql(map(quote, feature_names))} AS vector"
    scored_events = model.score_with_features(
        events, *_MESSAGE_POSITION_COLUMNS, KEY
    ).selectExpr(*_MESSAGE_POSITION_COLUMNS, KEY, "p_fraud", vector_sql)
    hashed_events = checkpoint_dataframe(
        scored_events.withColumn("content", md5(col("vector").cast("string")))
    )
    scored_sources = model.score_with_features(sources, KEY).selectExpr(
        KEY, "p_fraud", vector_sql
    )
    distinct_sources = checkpoint_dataframe(
        scored_sources.distinct().toDF(KEY, "p_source", "source_vector")
    )

    changed_features_sql = f"filter({collection_literal_sql(feature_names, 'array<string>')}, (name, slot) -> vector[slot] != source_vector[slot])"
    distinct_events = checkpoint_dataframe(
        hashed_events.drop(*_MESSAGE_POSITION_COLUMNS).distinct()
    )
    pairs = skew_aware_join(distinct_events, distinct_sources).withColumn(
        "changed", expr(changed_features_sql)
    )
    sort_key_sql = "struct(size(changed) AS changed_count, array_join(changed, ',') AS changed_features, p_source)"
    closest_matches = pairs.groupBy(KEY, "content").agg(
        expr(f"min({sort_key_sql}) AS closest")
    )
    return hashed_events.join(
        clear_known_partitioning(closest_matches), [KEY, "content"]
    ).select(
        *_MESSAGE_POSITION_COLUMNS,
        KEY,
        "closest.changed_count",
        "closest.changed_features",
        col("p_fraud").alias("p_event"),
        "closest.p_source",
        (is_alert(col("p_fraud")) != is_alert(col("closest.p_source"))).alias(
            "flipped"
        ),
    )
