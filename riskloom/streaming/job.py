"""A configured, restartable streaming job."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from riskloom.runtime import session_settings


@dataclass(frozen=True)
class StreamJob:
    """A stream writer and the ``checkpoint`` directory that each run resumes from.

    ``settings`` apply only to this query, because Spark copies the session configuration when a query starts.
    """

    spark: SparkSession
    writer: DataStreamWriter
    checkpoint: str
    settings: Mapping[str, str] = field(default_factory=dict)

    def _start(self, **trigger) -> StreamingQuery:
        with session_settings(self.spark, self.settings):
            return self.writer.trigger(**trigger).start(
                checkpointLocation=self.checkpoint
            )

    def start(self, interval: str = "0 seconds") -> StreamingQuery:
        """Run in the background until stopped, with at most one micro-batch per ``interval``."""
        return self._start(processingTime=interval)

    def drain(self) -> None:
        """Process all available data, then stop. Query errors propagate to the caller."""
        query = self._start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def follow(self, input_steps: Iterable) -> None:
        """Run while iterating over ``input_steps``, processing all available data after each step."""
        query = self.start()
        try:
            for _ in input_steps:
                query.processAllAvailable()
        finally:
            query.stop()
