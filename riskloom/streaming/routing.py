"""Shared micro-batch logic: parse messages once, process valid events and quarantine the rest."""

import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if

from riskloom.operators.events import (
    REJECT_SCHEMA,
    flatten,
    is_valid_event,
    parse_messages,
    clear_accepted_payloads,
)
from riskloom.runtime import cached, run_concurrently
from riskloom.schema import POSITION_SCHEMA, SchemaDict
from riskloom.sources.files import Folder
from riskloom.sources.sinks import AppendTable
from riskloom.sources.topics import Topic
from riskloom.streaming.job import StreamJob

log = logging.getLogger(__name__)

_MIN_ROWS_PER_FILE = 1000

EventHandler = Callable[[DataFrame, str], None]


def route_events(
    spark: SparkSession,
    topic: Topic,
    event_schema: SchemaDict,
    handler: EventHandler,
    rejects: AppendTable,
    checkpoint: str,
    field_aliases: Mapping[str, str] | None = None,
) -> StreamJob:
    """Build a job that calls ``handler(events, load_id)`` for each micro-batch containing valid events.

    A micro-batch replayed after a failure keeps the same ``load_id``. Invalid messages are written
    to ``rejects`` with their raw key and value. Any error stops the stream.
    """
    rejects.create_if_missing(REJECT_SCHEMA)
    # Batch IDs restart with each new checkpoint, so they cannot uniquely identify a load on their own.
    stream_id = Folder(spark, checkpoint).remember(
        "stream_id.json", lambda: uuid.uuid4().hex
    )
    parsed = clear_accepted_payloads(
        parse_messages(topic.subscribe(spark, checkpoint), event_schema, field_aliases)
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_id = f"{stream_id}-{batch_id}"
        with cached(batch_df):
            num_accepted, num_rejected = batch_df.agg(
                count_if(is_valid_event()), count("reason")
            ).first()
            coalesced = batch_df.coalesce(
                1 + (num_accepted + num_rejected) // _MIN_ROWS_PER_FILE
            )
            writes = []
            if num_accepted:
                writes.append(
                    lambda: handler(
                        flatten(coalesced.filter(is_valid_event()), *POSITION_SCHEMA),
                        load_id,
                    )
                )
            if num_rejected:
                writes.append(
                    lambda: rejects.append(coalesced.filter(~is_valid_event()), load_id)
                )
            run_concurrently(spark, writes)
        log.info(
            "Micro-batch %d: %d events, %d rejected messages.",
            batch_id,
            num_accepted,
            num_rejected,
        )

    return StreamJob(spark, parsed.writeStream.foreachBatch(route_batch), checkpoint)
