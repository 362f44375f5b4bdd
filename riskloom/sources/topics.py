"""Message topics backed by Kafka or by a directory of Parquet files."""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.sql import to_ddl, utc_sql
from riskloom.runtime import make_unique_path, spread
from riskloom.schema import MESSAGE_SCHEMA
from riskloom.sources.files import Folder
from riskloom.sources.tables import create_file_stream_reader

log = logging.getLogger(__name__)

SEND_RETRIES = 3

# Each row group is read by one task, so small row groups let all cores parse a micro-batch with few files.
MESSAGE_FILE_OPTIONS = {"parquet.block.size": str(2 * 1024 * 1024)}

# Limit the micro-batch size so that executors can still cache each batch when processing a backlog.
_BATCH_MESSAGES_PER_CORE = 100_000
_BATCH_BYTES_PER_CORE = 128 * 1024 * 1024
_BATCH_FILES_PER_CORE = 4


class Topic(Protocol):
    """Topic interface used by the jobs. Published messages have binary ``msg_key`` and ``msg_value`` columns."""

    @property
    def address(self) -> str:
        """Unique identifier of the topic."""

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        """Return a stream of messages in ``MESSAGE_SCHEMA`` for the job that owns ``checkpoint``."""

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        """Publish all messages, raising an error once retries are exhausted.

        Where supported, ``delivery_id`` acts as an idempotency key. Kafka topics ignore it.
        """

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages."""


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the ``spark-sql-kafka`` package on the cluster.

    ``start`` applies to a job's first run only; later runs resume from its checkpoint.
    ``options`` are passed to the connector unchanged and override the defaults.
    """

    servers: str
    name: str
    start: str = "latest"
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def address(self) -> str:
        return f"{self.servers}/{self.name}"

    def read_options(self, num_cores: int) -> dict[str, str]:
        """Return options that read only committed messages and split hot partitions across tasks."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.isolation.level": "read_committed",
            "subscribe": self.name,
            "startingOffsets": self.start,
            "minPartitions": str(num_cores),
            "maxOffsetsPerTrigger": str(num_cores * _BATCH_MESSAGES_PER_CORE),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return options that wait for all in-sync replicas and retry failed sends idempotently."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "kafka.acks": "all",
            "kafka.enable.idempotence": "true",
            "kafka.retries": str(SEND_RETRIES),
            "topic": self.name,
            **self.options,
        }

    @staticmethod
    def from_records(records: DataFrame) -> DataFrame:
        return records.selectExpr(
            "partition", "offset", utc_sql("timestamp"), "key", "value"
        ).toDF(*MESSAGE_SCHEMA)

    @staticmethod
    def to_records(messages: DataFrame) -> DataFrame:
        return messages.selectExpr("msg_key AS key", "msg_value AS value")

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        options = self.read_options(spark.sparkContext.defaultParallelism)
        return self.from_records(spark.readStream.load(format="kafka", **options))

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        self.to_records(messages).write.save(format="kafka", **self.write_options())

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self.to_records(messages)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files in ``MESSAGE_SCHEMA``, for replaying an archive or running without a broker.

    With no broker to assign partitions and offsets, stable values are derived from each published message's
    file name and row index. A directory supports either batch publishers or a single streaming publisher.

    Micro-batches are limited by ``files_per_batch`` if set, otherwise by ``bytes_per_core``.
    If neither is set, a micro-batch reads all available files.
    """

    path: str
    start: str = "earliest"
    bytes_per_core: int | None = _BATCH_BYTES_PER_CORE
    files_per_batch: int | None = None

    def __post_init__(self) -> None:
        if self.start not in ("earliest", "latest"):
            raise ValueError(
                f"A folder topic starts at 'earliest' or 'latest', not {self.start!r}."
            )

    @property
    def address(self) -> str:
        return self.path

    @classmethod
    def from_archive(
        cls, spark: SparkSession, path: str, batches: int = 1
    ) -> "FolderTopic":
        """Create a topic that replays an archived file or directory tree in at least ``batches`` micro-batches.

        The archive is read in place where possible. Micro-batches consume whole files, so an archive
        with fewer than ``batches`` files is first copied and range-partitioned by offset.
        """
        # The file source requires a directory or a glob, so turn the path into a glob that matches only itself.
        topic = cls(f"{path[:-1]}[{path[-1]}]")
        num_cores = spark.sparkContext.defaultParallelism
        if batches == 1:
            return topic
        archive = topic.read(spark)
        if len(archive.inputFiles()) < batches:
            topic = cls(make_unique_path(spark, "archive"))
            archive.repartitionByRange(
                batches * num_cores, "msg_offset", "msg_partition"
            ).write.parquet(topic.path)
        num_files = len(topic.read(spark).inputFiles())
        return replace(
            topic,
            files_per_batch=max(
                1, min(num_files // batches, num_cores * _BATCH_FILES_PER_CORE)
            ),
        )

    def _files(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(
            self.path, recursiveFileLookup=True
        )

    @staticmethod
    def _positioned(messages: DataFrame) -> DataFrame:
        file_hash = "xxhash64(_metadata.file_name)"
        partition = f"coalesce(msg_partition, int({file_hash} & {2**31 - 1}))"
        offset = f"coalesce(msg_offset, shiftleft(shiftrightunsigned({file_hash}, 33), 32) + _metadata.row_index)"
        return messages.withColumns(
            {"msg_partition": expr(partition), "msg_offset": expr(offset)}
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return self._positioned(self._files(spark))

    def subscribe(self, spark: SparkSession, checkpoint: str) -> DataFrame:
        reader = create_file_stream_reader(spark, to_ddl(MESSAGE_SCHEMA))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        elif self.bytes_per_core:
            reader = reader.option(
                "maxBytesPerTrigger",
                self.bytes_per_core * spark.sparkContext.defaultParallelism,
            )
        messages = reader.parquet(self.path)
        if self.start == "latest":
            messages = self._after_first_subscription(
                messages, Folder(spark, checkpoint)
            )
        return spread(self._positioned(messages))

    def _after_first_subscription(
        self, messages: DataFrame, checkpoint: Folder
    ) -> DataFrame:
        modified_at = unix_micros("_metadata.file_modification_time")

        def get_latest_modification_time() -> int:
            return (
                self._files(messages.sparkSession).select(F.max(modified_at)).first()[0]
                or 0
            )

        return messages.filter(
            modified_at
            > checkpoint.remember("topic_start.json", get_latest_modification_time)
        )

    @staticmethod
    def _stamped(messages: DataFrame) -> DataFrame:
        return messages.selectExpr(f"{utc_sql()} AS msg_time", "msg_key", "msg_value")

    def publish(self, messages: DataFrame, delivery_id: str | None = None) -> None:
        # Write to a hidden staging directory and commit with a single rename, so retries create no duplicates.
        folder = Folder(messages.sparkSession, self.path)
        target_dir = f"delivery-{delivery_id or uuid.uuid4().hex}"
        if folder.has(target_dir):
            return
        for retries_left in range(SEND_RETRIES, -1, -1):
            staging_dir = f"_attempt-{uuid.uuid4().hex}"
            try:
                self._stamped(messages).write.options(**MESSAGE_FILE_OPTIONS).parquet(
                    f"{folder.path}/{staging_dir}"
                )
                return folder.rename(staging_dir, target_dir)
            except (Py4JJavaError, PySparkException):
                if not retries_left:
                    raise
                log.warning(
                    "Publishing to %s failed; %d retries left.", self.path, retries_left
                )

    def stream_writer(self, messages: DataFrame) -> DataStreamWriter:
        return (
            self._stamped(messages)
            .writeStream.format("parquet")
            .option("path", self.path)
        )
