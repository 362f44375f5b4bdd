"""Streaming jobs that score payments and write to a prediction table."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.model.fraud_model import FraudModel
from riskloom.operators.merging import keep_greatest
from riskloom.schema import KEY, LINEAGE_SCHEMA, POSITION_SCHEMA, SchemaDict
from riskloom.sources.keyed import Bucketing, KeyedTable
from riskloom.sources.manifests import build_prediction_schema
from riskloom.sources.sinks import AppendTable
from riskloom.sources.topics import Topic
from riskloom.streaming.job import StreamJob
from riskloom.streaming.routing import route_events

# Column order matters: the columns after the key are compared in this order to select the latest event.
_CURRENT_PREDICTION_SCHEMA: SchemaDict = {
    KEY: "bigint",
    "msg_time": "timestamp_ntz",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "prediction": "double",
    "p_fraud": "double",
}


def build_scoring_stream(
    spark: SparkSession,
    topic: Topic,
    model: FraudModel,
    predictions: AppendTable,
    rejects: AppendTable,
    checkpoint: str,
    *,
    spellings: Mapping[str, str] | None = None,
    tags: Mapping[str, str | int] | None = None,
    preview: int = 0,
) -> StreamJob:
    """Build a job that appends one prediction per event, with its encoded features and message position.

    The model and encoder are not refitted. A new table is partitioned by day; an existing table's
    schema is extended with any columns that the model and tags require.

    Args:
        spellings: Message field names for the key and features, where they differ from the model's names.
        tags: Constant columns to record with each prediction, such as the model name.
        preview: Number of predictions to print from each micro-batch.
    """
    tags = tags or {}
    tag_schema = {
        name: "int" if isinstance(value, int) else "string"
        for name, value in tags.items()
    }
    predictions.make_room(
        build_prediction_schema(model.encoder.layout) | tag_schema,
        extras=LINEAGE_SCHEMA,
    )

    def append(events: DataFrame, load_id: str) -> None:
        scored = model.score_with_features(events, KEY, *POSITION_SCHEMA)
        if preview:
            scored.select(KEY, "prediction", "probability").orderBy(KEY).show(
                preview, truncate=False
            )
        predictions.append(
            scored.withColumns({name: lit(value) for name, value in tags.items()}),
            load_id,
        )

    spellings = {**model.spellings, **(spellings or {})}
    return route_events(
        spark, topic, model.input_layout, append, rejects, checkpoint, spellings
    )


def get_current_prediction_table(
    spark: SparkSession, path: str, bucketing: Bucketing = Bucketing()
) -> KeyedTable:
    """Return the table maintained by :func:`build_upsert_stream`."""
    return KeyedTable(spark, path, _CURRENT_PREDICTION_SCHEMA, bucketing)


def build_upsert_stream(
    spark: SparkSession,
    topic: Topic,
    model: FraudModel,
    path: str,
    rejects: AppendTable,
    checkpoint: str,
    bucketing: Bucketing = Bucketing(),
) -> StreamJob:
    """Build a job that upserts the prediction for each payment's latest event, regardless of arrival order.

    Timestamp ties are broken by highest partition, then highest offset. Keeping the maximum is
    idempotent, so replaying a micro-batch has no effect.
    """
    model = model.trimmed()
    table = get_current_prediction_table(spark, path, bucketing)
    table.create_if_missing()

    def upsert(events: DataFrame, _load_id: str) -> None:
        table.merge(model.score(events, KEY, *POSITION_SCHEMA), keep_greatest)

    return route_events(
        spark, topic, model.input_layout, upsert, rejects, checkpoint, model.spellings
    )
