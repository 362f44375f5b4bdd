"""Feature encoding of the payment stream for consumers that use their own model."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.model.encoder import Encoder
from riskloom.operators.categories import count_categories, with_category_codes
from riskloom.schema import KEY, POSITION_SCHEMA, categorical_features
from riskloom.sources.sinks import AppendTable
from riskloom.sources.topics import Topic
from riskloom.streaming.job import StreamJob
from riskloom.streaming.routing import route_events


def build_encoding_stream(
    spark: SparkSession,
    topic: Topic,
    encoder: Encoder,
    output_table: AppendTable,
    rejects: AppendTable,
    checkpoint: str,
    *,
    refit: bool = False,
) -> StreamJob:
    """Build a job that appends each event's ``features`` vector and ``unseen_fields`` count.

    With ``refit``, the categorical columns are written instead, rank-encoded within each micro-batch.
    This requires no saved vocabulary, but the resulting codes are not compatible with a trained model.
    """
    categorical_schema = categorical_features(encoder.layout)

    def vectorize(events: DataFrame) -> DataFrame:
        return encoder.vectorize(events, *POSITION_SCHEMA, KEY).select(
            "*", encoder.unseen_fields()
        )

    def refit_and_encode(events: DataFrame) -> DataFrame:
        return with_category_codes(
            events, count_categories(events), list(categorical_schema)
        )

    if refit:
        input_schema, encode, output_schema = (
            categorical_schema,
            refit_and_encode,
            dict.fromkeys(categorical_schema, "double"),
        )
    else:
        input_schema, encode, output_schema = (
            encoder.layout,
            vectorize,
            {"features": "array<double>", "unseen_fields": "int"},
        )
    output_table.create_if_missing(POSITION_SCHEMA | {KEY: "bigint"} | output_schema)

    def append(events: DataFrame, load_id: str) -> None:
        output_table.append(encode(events), load_id)

    return route_events(spark, topic, input_schema, append, rejects, checkpoint)
