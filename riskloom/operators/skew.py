"""Joins that handle skewed keys without dropping rows."""

from collections.abc import Hashable, Mapping, Sequence
from functools import partial
from math import ceil, log2
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from riskloom.functions.evaluation import evaluate_once
from riskloom.functions.sql import quote
from riskloom.runtime import run_concurrently, get_shuffle_partitions
from riskloom.schema import KEY

# Maps each hot key to its number of salt buckets.
HotKeys = Mapping[Hashable, int]

PLACE = "_place"

_SALT = "_salt"
_PROBED_SHARE = 0.05
_MIN_HOT_ROWS = 1000

# Sizes in the row format Spark uses for sorting, where a null takes as much space as a number.
_NUMBER_BYTES = 8
_OTHER_BYTES = 24
_TASK_BYTES = 192 * 2**20
_LARGE_JOIN_BYTES = 2 * 2**30
# Up to this many partitions, Spark writes shuffle files directly, without buffering the input split in memory.
_UNBUFFERED_PARTITIONS = 200


def compute_hot_key_threshold(total_rows: float, partitions: int) -> float:
    """Return half the average rows per partition, at least ``_MIN_HOT_ROWS``. At most ``2 * partitions`` keys exceed it."""
    return max(_MIN_HOT_ROWS, total_rows / (2 * partitions))


def allocate_salt_buckets(
    counts: Mapping[Hashable, float], threshold: float
) -> HotKeys:
    """Allocate salt buckets to each key above the threshold from :func:`compute_hot_key_threshold`.

    Bucket counts are powers of two, sized so that each bucket holds at most half the threshold.
    Each bucket replicates the key's matching rows. In total, there are at most eight buckets per partition.
    """
    return {
        value: 2 ** ceil(log2(2 * count / threshold))
        for value, count in counts.items()
        if count > threshold
    }


def _estimate_key_counts(
    rows: DataFrame, partitions: int, key: str
) -> tuple[float, dict[Hashable, float]]:
    """Estimate the number of rows with a non-null key, and the row count of each candidate hot key."""
    sampled_counts = (
        rows.select(key).dropna().sample(_PROBED_SHARE, seed=0).rollup(key).count()
    )
    counts = {
        value: count / _PROBED_SHARE
        for value, count in sampled_counts.orderBy(desc("count")).take(
            2 * partitions + 1
        )
    }
    return counts.pop(None, 0), counts


def detect_hot_keys(
    rows: DataFrame, partitions: int | None = None, key: str = KEY
) -> HotKeys:
    """Return the keys above :func:`compute_hot_key_threshold`, with their salt bucket counts.

    Sampling the key column is enough to find keys this frequent. They only affect how work is distributed.
    """
    partitions = partitions or get_shuffle_partitions(rows.sparkSession)
    total, counts = _estimate_key_counts(rows, partitions, key)
    return allocate_salt_buckets(counts, compute_hot_key_threshold(total, partitions))


def _salt_bucket_count(hot: HotKeys, key: str) -> Column:
    bucket_count = lit(1)
    for count in sorted(set(hot.values())):
        bucket_count = when(
            col(key).isin([value for value in hot if hot[value] == count]), count
        ).otherwise(bucket_count)
    return bucket_count


def join_with_salt_buckets(
    sides: Sequence[DataFrame],
    bucket_counts: Sequence[Column | None],
    key: str = KEY,
    num_tasks: int | None = None,
) -> DataFrame:
    """Inner-join two tables or streams, salting each side's keys according to ``bucket_counts``.

    Rows are assigned to buckets by their integer ``_place`` column, which must be deterministic across
    task retries. Matching rows on the other side are replicated to every bucket. Spark chooses the
    parallelism unless ``num_tasks`` is given.
    """
    sides, salt_cols = list(sides), []
    for side_idx, other_idx in ((0, 1), (1, 0)):
        if bucket_counts[side_idx] is not None:
            salt_col = f"_salt_{side_idx}"
            sides[side_idx] = sides[side_idx].withColumn(
                salt_col, pmod(PLACE, bucket_counts[side_idx]).cast("int")
            )
            sides[other_idx] = sides[other_idx].withColumn(
                salt_col, explode(sequence(lit(0), bucket_counts[side_idx] - 1))
            )
            salt_cols.append(salt_col)
    left, right = (side.drop(PLACE) for side in sides)
    if num_tasks:
        left, right = (
            side.repartition(num_tasks, key, *salt_cols) for side in (left, right)
        )
    return left.join(right, [key, *salt_cols]).drop(*salt_cols)


def salted_join(
    sides: Sequence[DataFrame],
    hot: Sequence[HotKeys],
    key: str = KEY,
    num_tasks: int | None = None,
) -> DataFrame:
    """Join with :func:`join_with_salt_buckets`, salting only each side's ``hot`` keys."""
    return join_with_salt_buckets(
        sides,
        [_salt_bucket_count(keys, key) if keys else None for keys in hot],
        key,
        num_tasks,
    )


def _with_salt_index(
    rows: DataFrame, hot: HotKeys, partitions: int, key: str
) -> DataFrame:
    """Assign salt indexes to hot-key rows round-robin, since they may be exact duplicates in a single input split."""
    if not hot:
        return rows
    is_hot = col(key).isin(*hot)
    hot_df = (
        rows.filter(is_hot)
        .repartition(partitions)
        .withColumn(PLACE, spark_partition_id())
    )
    return hot_df.union(rows.filter(~is_hot).withColumn(PLACE, lit(0)))


def _estimate_row_bytes(rows: DataFrame) -> int:
    return sum(
        _NUMBER_BYTES if isinstance(field.dataType, NumericType) else _OTHER_BYTES
        for field in rows.schema
    )


def _fits_in_memory(rows: DataFrame, size: float, max_bytes: float) -> bool:
    """Check whether ``size`` plus string data fits in ``max_bytes``. Hash tables cannot spill, so strings are measured."""
    non_numeric_cols = [
        field.name
        for field in rows.schema
        if not isinstance(field.dataType, NumericType)
    ]
    if size > max_bytes or not all(
        isinstance(rows.schema[name].dataType, StringType) for name in non_numeric_cols
    ):
        return False
    string_bytes = (
        rows.agg(
            *[F.sum(octet_length(quote(name))) for name in non_numeric_cols]
        ).first()
        if non_numeric_cols
        else ()
    )
    return size + sum(filter(None, string_bytes)) <= max_bytes


def skew_aware_join(left: DataFrame, right: DataFrame, key: str = KEY) -> DataFrame:
    """Inner-join two stored tables of any size, salting hot keys detected by sampling each side.

    A small join without hot keys runs as a regular join, and Spark picks the strategy from table sizes.
    Those are compressed sizes, far below the memory needed to sort wide rows, so a large join derives
    its task count from row count and width. If each partition of the smaller side fits comfortably
    in memory, a shuffle hash join is used to avoid sorting the larger side.
    """
    spark, sides = left.sparkSession, [left, right]
    partitions = get_shuffle_partitions(spark)
    max_partitions = max(partitions, _UNBUFFERED_PARTITIONS)
    key_stats = run_concurrently(
        spark,
        [partial(_estimate_key_counts, side, max_partitions, key) for side in sides],
    )
    sizes = [
        total * _estimate_row_bytes(side) for side, (total, _) in zip(sides, key_stats)
    ]
    num_tasks = None
    if sum(sizes) > _LARGE_JOIN_BYTES:
        partitions = num_tasks = min(
            max_partitions, max(partitions, ceil(sum(sizes) / _TASK_BYTES))
        )
    hot = [
        allocate_salt_buckets(counts, compute_hot_key_threshold(total, partitions))
        for total, counts in key_stats
    ]
    if not any(hot):
        smaller_idx = sizes.index(min(sizes))
        if num_tasks and _fits_in_memory(
            sides[smaller_idx], sizes[smaller_idx], num_tasks * _TASK_BYTES / 2
        ):
            sides[smaller_idx] = sides[smaller_idx].hint("shuffle_hash")
        return salted_join(sides, hot, key, num_tasks)
    # Force a sort-merge join: duplicates compress so well that Spark may broadcast a skewed side instead of splitting it.
    indexed_sides = [
        _with_salt_index(side, keys, partitions, key).hint("merge")
        for side, keys in zip(sides, hot)
    ]
    return salted_join(indexed_sides, hot, key, num_tasks)


def balanced_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    dealt_by: Sequence[str],
    how: Literal["inner", "left", "left_semi", "left_anti"] = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table that has only a few rows per value of the first join key in ``on``.

    Rows with a ``hot`` key are salted by hashing the ``dealt_by`` columns, which should vary within that key.
    Matching lookup rows are replicated to every salt bucket. Hot keys are detected by sampling unless provided.
    """
    hot = detect_hot_keys(rows, key=on[0]) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(on), how)
    bucket_count = _salt_bucket_count(hot, on[0])
    salted_df = rows.withColumn(
        _SALT, pmod(xxhash64(*dealt_by), bucket_count).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        _SALT, explode(sequence(lit(0), bucket_count - 1))
    )
    return salted_df.join(replicated_lookup, [*on, _SALT], how).drop(_SALT)


def clear_known_partitioning(rows: DataFrame, key: str = KEY) -> DataFrame:
    """Return the same rows with their partitioning by ``key`` hidden from the optimizer.

    Adaptive query execution only splits a skewed join key if no adjacent aggregation shares the join's
    shuffle. Calling this between the two enables that, at the cost of an extra shuffle of the aggregated rows.
    """
    return rows.withColumn(key, evaluate_once(col(key)))
