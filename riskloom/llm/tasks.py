"""Helpers for running Python functions on executors and materializing DataFrames to shared storage."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.runtime import make_unique_path, scratch_dir, session_settings
from riskloom.shipping import Batches, map_batches

Materializer = Callable[[DataFrame], DataFrame]

_BATCH_ROWS = 10_000
_BATCH_BYTES = 4 * 2**20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _batches_to_rows(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        rows_per_slice = max(1, _BATCH_BYTES * len(batch) // max(1, batch.nbytes))
        for start in range(0, len(batch), rows_per_slice):
            yield from batch.slice(start, rows_per_slice).to_pylist()


def _rows_to_batches(rows: Iterable[tuple], schema: pa.Schema) -> Batches:
    binary_indices = [
        index for index, field in enumerate(schema) if field.type == pa.binary()
    ]
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        for index in binary_indices:
            buffered_bytes += len(row[index])
        if len(buffer) >= _BATCH_ROWS or buffered_bytes >= _BATCH_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``func`` row by row, in Arrow batches of a few megabytes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return map_batches(
        df,
        lambda batches: _rows_to_batches(func(_batches_to_rows(batches)), arrow_schema),
        schema,
    )


def with_memory_release(
    func: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap ``func`` to release unused memory when it finishes, so the worker does not hold it during later stages."""

    def wrapper(batches: Batches) -> Batches:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(ctypes.c_size_t(0))

    return wrapper


def compute_shard_count(spark: SparkSession, total_size: int, shard_size: int) -> int:
    """Return the number of shards needed for ``total_size``, with at least one per core."""
    return max(spark.sparkContext.defaultParallelism, -(-total_size // shard_size))


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so it is computed once and survives executor loss."""
    return _write_and_reload(df, make_unique_path(df.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like :func:`materialize` whose tables are deleted when the context exits."""
    with scratch_dir(spark, purpose) as folder:
        table_ids = count()
        yield lambda df: _write_and_reload(df, f"{folder}/{next(table_ids)}")
