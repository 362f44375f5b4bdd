"""Stream-stream join of transaction and identity rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.functions.sql import to_ddl, quote
from riskloom.operators.messages import to_messages
from riskloom.operators.skew import PLACE, join_with_salt_buckets
from riskloom.schema import KEY, SchemaDict
from riskloom.sources.files import Folder
from riskloom.sources.tables import create_file_stream_reader
from riskloom.sources.topics import Topic
from riskloom.streaming.job import StreamJob

TRANSACTION_PARTITIONS = 8

# Rows may wait indefinitely for a match, so keep the join state on disk rather than on the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession, path: str, schema: SchemaDict
) -> DataFrame:
    """Read the Parquet files under ``path`` as a stream with an explicit schema."""
    return create_file_stream_reader(spark, to_ddl(schema)).parquet(path)


def _pack_join_side(df: DataFrame, struct_name: str) -> DataFrame:
    """Select the join key, a hash of the row's file position, and a struct of the remaining columns.

    Using one struct lets the state store copy those columns as a single block of bytes.
    """
    value_cols = ", ".join(quote(name) for name in df.columns if name != KEY)
    position_hash = f"xxhash64(_metadata.file_path, _metadata.row_index) AS {PLACE}"
    return df.selectExpr(KEY, position_hash, f"struct({value_cols}) AS {struct_name}")


def build_join_stream(
    transactions: DataFrame,
    identities: DataFrame,
    topic: Topic,
    checkpoint: str,
    *,
    transaction_shares: int = TRANSACTION_PARTITIONS,
    identity_shares: int = 1,
) -> StreamJob:
    """Build a job that joins two :func:`read_parquet_stream` inputs by key and publishes each match once.

    Either side may arrive first, with any delay. Hot keys are not known in advance, so every key is
    salted into a fixed number of buckets and the other side's rows are replicated to each bucket.
    By default only identity rows are replicated, because they are narrower. The bucket counts
    (``transaction_shares`` and ``identity_shares``) determine how state is partitioned, so the
    first run's values apply for the lifetime of the checkpoint.
    """
    spark = transactions.sparkSession
    bucket_counts = Folder(spark, checkpoint).remember(
        "shares.json", lambda: [transaction_shares, identity_shares]
    )
    join_sides = _pack_join_side(transactions, "payment"), _pack_join_side(
        identities, "device"
    )
    joined = join_with_salt_buckets(
        join_sides, [lit(count) if count > 1 else None for count in bucket_counts]
    )
    messages = to_messages(joined.select(KEY, "payment.*", "device.*"))
    return StreamJob(
        spark, topic.stream_writer(messages), checkpoint, _ROCKSDB_STATE_STORE_CONF
    )
