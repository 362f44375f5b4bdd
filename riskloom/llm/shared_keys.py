"""Find the keys that occur more than once in a corpus with many keys per document.

Most keys are unique, and one Spark row per key would take several times the space of the text. Keys
are therefore shuffled as packed arrays, one per shard, and only shared keys are expanded into rows.

Partitioning a task's keys directly into a million shards would produce single-element arrays, so
they are routed as in a butterfly network: each shuffle sets one digit of the shard id and leaves the
others unchanged. Shards stay balanced at every stage, and arrays stay large at any corpus size.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import count, pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.arrays import (
    repeated_run_mask,
    mix64,
    packed,
    run_start_mask,
    unpack_array,
)
from riskloom.llm.tasks import compute_shard_count
from riskloom.shipping import Batches, map_batches

ENTRIES_PER_SHARD = 500_000
MAX_FAN_OUT = 2048

_ENTRY_DTYPE = np.dtype(
    [("key", "<i8"), ("doc_id", "<i8"), ("slot", "<i8"), ("shared", "?")]
)
_SHUFFLE_SCHEMA = "shard long, entries binary"


class Entries(NamedTuple):
    """Parallel arrays of keys, document ids and caller-defined ``slot`` values."""

    keys: np.ndarray
    doc_ids: np.ndarray
    slots: np.ndarray


class ShuffleStage(NamedTuple):
    """A shuffle that sets the base-``fan_out`` digit of the shard id with place value ``stride``."""

    shards: int
    fan_out: int
    stride: int


def plan_shuffle_stages(min_shards: int, max_fan_out: int) -> list[ShuffleStage]:
    """Plan the fewest stages needed for at least ``min_shards`` shards, most significant digit first."""
    n_stages = next(n for n in count(1) if max_fan_out**n >= min_shards)
    fan_out = min(max_fan_out, ceil(min_shards ** (1 / n_stages)))
    return [
        ShuffleStage(fan_out**n_stages, fan_out, fan_out**position)
        for position in reversed(range(n_stages))
    ]


def _duplicate_masks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicate keys, and all but the first of each in sort order."""
    order = np.argsort(keys)
    is_run_start = run_start_mask(keys[order])
    is_duplicate, is_extra_copy = np.empty((2, len(keys)), bool)
    is_duplicate[order], is_extra_copy[order] = (
        repeated_run_mask(is_run_start),
        ~is_run_start,
    )
    return is_duplicate, is_extra_copy


def _coalesce_entries(chunks: Iterable[Entries]) -> Iterator[Entries]:
    buffer, n_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_buffered += len(chunk.keys)
        if n_buffered >= ENTRIES_PER_SHARD:
            yield Entries(*map(np.concatenate, zip(*buffer)))
            buffer, n_buffered = [], 0
    if n_buffered:
        yield Entries(*map(np.concatenate, zip(*buffer)))


def _partition_entries(
    entries: np.ndarray, source_shard: int, hop: ShuffleStage
) -> pa.RecordBatch:
    """Partition the entries of ``source_shard`` into one packed array per destination shard of this stage."""
    is_duplicate, is_extra_copy = _duplicate_masks(entries["key"].copy())
    entries["shared"] |= is_duplicate

    # Local duplicates are already flagged as shared, so only one must reach the key's shard. Spread the rest to avoid skew.
    target_shards = entries["key"] >> 32
    target_shards[is_extra_copy] = mix64(entries["doc_id"][is_extra_copy]) % np.uint64(
        hop.shards
    )
    target_digits = (target_shards // hop.stride % hop.fan_out).astype(
        np.min_scalar_type(hop.fan_out)
    )
    order = np.argsort(target_digits, kind="stable")
    starts = np.flatnonzero(run_start_mask(target_digits[order]))
    blobs = [
        packed(entries.take(order[start:end]))
        for start, end in pairwise([*starts, len(order)])
    ]
    digit_deltas = (
        target_digits[order[starts]].astype(np.int64)
        - source_shard // hop.stride % hop.fan_out
    )
    return pa.record_batch(
        {"shard": source_shard + digit_deltas * hop.stride, "entries": blobs}
    )


def _partition_batches(
    entries_of: Callable[[Batches], Iterable[Entries]],
    hop: ShuffleStage,
    batches: Batches,
) -> Batches:
    for keys, doc_ids, slots in _coalesce_entries(entries_of(batches)):
        entries = np.zeros(len(keys), _ENTRY_DTYPE)
        entries["key"], entries["doc_id"], entries["slot"] = (
            mix64(keys) % np.uint64(hop.shards << 32),
            doc_ids,
            slots,
        )
        yield _partition_entries(entries, int(mix64(doc_ids[:1])[0]) % hop.shards, hop)


def _unpack_shard(shard: pa.Table) -> np.ndarray:
    return np.concatenate(
        [
            unpack_array(blob, _ENTRY_DTYPE)
            for blob in sorted(shard["entries"].to_pylist())
        ]
    )


def _make_repartitioner(hop: ShuffleStage) -> Callable[[pa.Table], pa.Table]:
    return lambda shard: pa.table(
        _partition_entries(_unpack_shard(shard), shard["shard"][0].as_py(), hop)
    )


def _filter_shared_entries(shard: pa.Table) -> pa.Table:
    entries = _unpack_shard(shard)
    shared_entries = entries[
        entries["shared"] | _duplicate_masks(entries["key"].copy())[0]
    ]
    return pa.table(
        {name: shared_entries[name].copy() for name in ("doc_id", "slot", "key")}
    )


def find_shared_entries(
    docs: DataFrame,
    entries_of: Callable[[Batches], Iterable[Entries]],
    estimated_entries: int,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, ``slot`` and ``key`` for every entry whose key is duplicated within or across documents.

    ``estimated_entries`` determines the shard count. A billion entries need one shuffle, and two
    trillion need two. Keys are hashed to 32 bits within a shard, so about one in 8,000 unique
    entries is returned as a false positive. There are no false negatives.
    """
    if max_fan_out < 2:
        raise ValueError("Expected a fan-out of at least 2.")
    first_hop, *remaining_hops = plan_shuffle_stages(
        compute_shard_count(docs.sparkSession, estimated_entries, ENTRIES_PER_SHARD),
        max_fan_out,
    )
    # Routing depends on entry order, so the order must be deterministic at every stage for task retries to be safe.
    sharded = map_batches(
        docs.sortWithinPartitions("doc_id"),
        partial(_partition_batches, entries_of, first_hop),
        _SHUFFLE_SCHEMA,
    )
    for hop in remaining_hops:
        sharded = sharded.groupBy("shard").applyInArrow(
            _make_repartitioner(hop), _SHUFFLE_SCHEMA
        )
    return sharded.groupBy("shard").applyInArrow(
        _filter_shared_entries, "doc_id long, slot long, key long"
    )
