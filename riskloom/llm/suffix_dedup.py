"""Exact substring deduplication across a corpus, using a bucketed suffix array.

A suffix array of the whole corpus would be many times its size. Only suffixes with the same first
``min_bytes`` bytes (their window) need to be compared, so the array is built in buckets:

1. Suffixes are bucketed by minimizer, the smallest rolling hash in the window, so equal windows are
   co-located. Consecutive suffixes usually share a minimizer and are shuffled as one run of text.
2. Runs that are alone in their bucket and have no internal repeats are filtered out before any
   text is shuffled. The remaining text is highly repetitive.
3. Each task sorts the suffixes of its buckets using :mod:`riskloom.llm.prefix_free` parsing.
4. Skewed buckets are salted into splits of bounded size (the ``share`` column). Each split emits its
   distinct windows, which are rebucketed by hashing longer substrings, eventually the whole window.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    pmod,
    xxhash64,
)

from riskloom.functions.sql import to_ddl
from riskloom.llm.arrays import (
    iter_blocks,
    take_byte_ranges,
    to_byte_buffers,
    concat_ranges,
    rolling_byte_hashes,
    run_start_mask,
    align_batches_by_key,
)
from riskloom.llm.corpus import documents, total_bytes
from riskloom.llm.groups import join_groups
from riskloom.llm.prefix_free import PrefixFreeParse
from riskloom.llm.shared_keys import Entries, find_shared_entries
from riskloom.llm.spans import merge_spans, remove_spans
from riskloom.llm.tasks import Materializer, scratch_tables, materialize
from riskloom.operators.columnwise import union_all
from riskloom.shipping import Batches, map_batches

MIN_BYTES = 200
MAX_BUCKET_RUNS = 256

_MAX_RUN_WINDOWS = 2048
_HASH_BATCH_SIZE = 15_000
_SCAN_BLOCK_BYTES = 4 * 2**20
_SORT_BLOCK_BYTES = 256 * 1024
_REBUCKET_BLOCK_BYTES = 32 * 1024

_RESULT_SCHEMA = {
    "doc_id": "bigint",
    "start": "bigint",
    "end": "bigint",
    "bucket": "bigint",
    "data": "binary",
}


class Runs(NamedTuple):
    """Runs of consecutive windows in the same bucket. ``periodic`` runs may contain duplicate windows."""

    texts: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    buckets: np.ndarray
    periodic: np.ndarray


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while step := min(covered, width - covered):
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _iter_bucket_changes(
    data: np.ndarray, min_bytes: int, hashed_bytes: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield, per batch, bucket change offsets, the new buckets, and the windows that start with their minimizer."""
    yield np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.int64)
    prev_bucket = None
    for start in range(0, len(data) - min_bytes + 1, _HASH_BATCH_SIZE):
        hashes = rolling_byte_hashes(
            data[start : start + _HASH_BATCH_SIZE + min_bytes - 1], hashed_bytes
        )
        buckets = _sliding_minima(hashes, min_bytes - hashed_bytes + 1)
        changes = np.flatnonzero(run_start_mask(buckets))[
            int(buckets[0] == prev_bucket) :
        ]
        prev_bucket = buckets[-1]
        yield start + changes, buckets[changes], start + np.flatnonzero(
            buckets == hashes[: len(buckets)]
        )


def find_runs(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int, hashed_bytes: int
) -> Runs:
    """Group each text's windows into runs, bucketed by their smallest rolling hash over ``hashed_bytes`` bytes."""
    changes, buckets, minimizer_starts = map(
        np.concatenate, zip(*_iter_bucket_changes(data, min_bytes, hashed_bytes))
    )
    starts = np.union1d(changes, offsets[:-1])
    text_idx = np.searchsorted(offsets[:-1], starts, "right") - 1
    ends = np.minimum(
        np.append(starts[1:], len(data)), offsets[text_idx + 1] - min_bytes + 1
    )

    n_parts = np.maximum(0, -((starts - ends) // _MAX_RUN_WINDOWS))
    text_idx = np.repeat(text_idx, n_parts)
    ends = np.repeat(ends, n_parts)
    starts = np.repeat(starts, n_parts) + concat_ranges(0, n_parts) * _MAX_RUN_WINDOWS
    ends = np.minimum(ends, starts + _MAX_RUN_WINDOWS)
    # A run extends past its minimizer only if that hash recurs, which it must if the run has two equal windows.
    periodic = np.searchsorted(minimizer_starts, ends - 1) > np.searchsorted(
        minimizer_starts, starts
    )
    buckets = buckets[np.searchsorted(changes, starts, "right") - 1]
    return Runs(text_idx, starts - offsets[text_idx], ends - starts, buckets, periodic)


def _generate_run_entries(
    min_bytes: int, hashed_bytes: int, batches: Batches
) -> Iterator[Entries]:
    for block in iter_blocks(batches, "text", _SCAN_BLOCK_BYTES):
        runs = find_runs(*to_byte_buffers(block["text"]), min_bytes, hashed_bytes)
        slots = runs.starts * _MAX_RUN_WINDOWS + runs.windows - 1
        entries = Entries(runs.buckets, block["doc_id"].to_numpy()[runs.texts], slots)
        yield entries
        yield Entries(*(field[runs.periodic] for field in entries))


def _find_candidate_runs(
    docs: DataFrame, min_bytes: int, hashed_bytes: int
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``bucket`` and ``data`` for runs that share a bucket or are periodic."""
    expected_entries = 2 * total_bytes(docs) // (min_bytes - hashed_bytes + 2)
    shared = find_shared_entries(
        docs, partial(_generate_run_entries, min_bytes, hashed_bytes), expected_entries
    )
    run_expr = f"struct(slot div {_MAX_RUN_WINDOWS} AS start, slot % {_MAX_RUN_WINDOWS} + {min_bytes} AS length, key)"
    runs_by_doc = shared.groupBy("doc_id").agg(
        collect_set(expr(run_expr)).alias("runs")
    )
    explode_expr = """inline(transform(runs, run -> struct(
        run.start, run.key AS bucket, substring(data, int(run.start + 1), int(run.length)) AS data)))"""
    texts = docs.select("doc_id", col("text").cast("binary").alias("data"))
    return texts.join(runs_by_doc.hint("merge"), "doc_id").selectExpr(
        "doc_id", explode_expr
    )


class WindowSpans(NamedTuple):
    """Spans of consecutive windows, each given as a run index and a byte range within that run."""

    runs: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _find_duplicate_windows(
    runs: pa.RecordBatch, min_bytes: int
) -> tuple[WindowSpans, WindowSpans]:
    """Return the duplicate windows in ``runs``, and one representative of each distinct window in split buckets."""
    content_ids = runs["data"].dictionary_encode().indices.to_numpy()
    is_unique = np.bincount(content_ids)[content_ids] == 1
    is_split = runs["shares"].to_numpy() > 1
    split_ids = np.cumsum(run_start_mask(runs["share"].to_numpy()))
    needs_sort = is_split | (np.bincount(split_ids, is_unique)[split_ids] > 0)

    # Identical runs are duplicates in full. One copy is sorted, only to match it against other runs in its bucket.
    sorted_runs = np.flatnonzero(needs_sort)[
        np.unique(content_ids[needs_sort], return_index=True)[1]
    ]
    data, offsets = to_byte_buffers(runs["data"].take(sorted_runs))
    counts = np.diff(offsets) - min_bytes + 1
    windows = concat_ranges(offsets[:-1], counts)
    run_idx = np.repeat(sorted_runs, counts)
    run_pos = concat_ranges(0, counts)
    first_seen = PrefixFreeParse(data, offsets, min_bytes).first_occurrences(windows)

    def mask_to_spans(mask: np.ndarray) -> WindowSpans:
        is_boundary = run_start_mask(2 * run_idx + mask)
        is_first = mask & is_boundary
        is_last = mask & np.roll(is_boundary, -1)
        return WindowSpans(
            run_idx[is_first], run_pos[is_first], run_pos[is_last] + min_bytes
        )

    partial_spans = mask_to_spans(
        (np.bincount(first_seen)[first_seen] > 1) & is_unique[run_idx]
    )
    dup_runs = np.flatnonzero(~is_unique)
    full_spans = (
        dup_runs,
        np.zeros_like(dup_runs),
        np.diff(to_byte_buffers(runs["data"])[1])[dup_runs],
    )
    return WindowSpans(
        *map(np.concatenate, zip(partial_spans, full_spans))
    ), mask_to_spans((first_seen == windows) & is_split[run_idx])


def _rebucket_windows(
    runs: pa.RecordBatch, spans: WindowSpans, min_bytes: int, hashed_bytes: int
) -> Batches:
    data, offsets = to_byte_buffers(runs["data"])
    span_data = take_byte_ranges(
        data, offsets[spans.runs] + spans.starts, spans.ends - spans.starts
    )
    doc_offsets = runs["start"].to_numpy()[spans.runs] + spans.starts
    span_batch = pa.record_batch(
        {
            "doc_id": runs["doc_id"].take(spans.runs),
            "start": doc_offsets,
            "data": span_data,
        }
    )
    for block in iter_blocks([span_batch], "data", _REBUCKET_BLOCK_BYTES):
        data, offsets = to_byte_buffers(block["data"])
        new_runs = find_runs(data, offsets, min_bytes, hashed_bytes)
        starts = block["start"].to_numpy()[new_runs.texts] + new_runs.starts
        lengths = new_runs.windows + min_bytes - 1
        content = take_byte_ranges(
            data, offsets[new_runs.texts] + new_runs.starts, lengths
        ).cast(pa.binary())
        doc_ids = block["doc_id"].take(new_runs.texts)
        yield pa.record_batch(
            [
                doc_ids,
                starts,
                starts + lengths,
                new_runs.buckets.view(np.int64),
                content,
            ],
            [*_RESULT_SCHEMA],
        )


def _process_bucket_splits(
    min_bytes: int, next_hashed_bytes: int, batches: Batches
) -> Batches:
    """Yield duplicate spans with a null bucket, and new runs for windows still to be compared across splits."""
    for runs in iter_blocks(
        align_batches_by_key(batches, "share"),
        "data",
        _SORT_BLOCK_BYTES,
        keep_together="share",
    ):
        duplicates, representatives = _find_duplicate_windows(runs, min_bytes)
        run_starts = runs["start"].to_numpy()[duplicates.runs]
        span_cols = [
            runs["doc_id"].take(duplicates.runs),
            run_starts + duplicates.starts,
            run_starts + duplicates.ends,
        ]
        null_cols = [
            pa.nulls(len(run_starts), dtype) for dtype in (pa.int64(), pa.binary())
        ]
        yield pa.record_batch([*span_cols, *null_cols], [*_RESULT_SCHEMA])
        yield from _rebucket_windows(
            runs, representatives, min_bytes, next_hashed_bytes
        )


def _sort_buckets(
    runs: DataFrame, min_bytes: int, next_hashed_bytes: int, max_runs: int
) -> DataFrame:
    skewed_buckets = runs.groupBy("bucket").count().filter(col("count") > max_runs)
    salted = (
        join_groups(runs, skewed_buckets, ["bucket"], ["doc_id", "start"], "left")
        .withColumn("shares", coalesce(ceil(col("count") / max_runs), lit(1)))
        .withColumn(
            "share", xxhash64("bucket", pmod(xxhash64("doc_id", "start"), "shares"))
        )
        .select("doc_id", "start", "data", "share", "shares")
    )
    sorted_runs = salted.repartition("share").sortWithinPartitions("share")
    return map_batches(
        sorted_runs,
        partial(_process_bucket_splits, min_bytes, next_hashed_bytes),
        to_ddl(_RESULT_SCHEMA),
    )


def _find_duplicate_spans(
    docs: DataFrame, min_bytes: int, max_runs: int, materializer: Materializer
) -> DataFrame:
    runs = materializer(_find_candidate_runs(docs, min_bytes, -(-min_bytes // 3)))
    span_dfs = []
    # Once a bucket holds one distinct window, each pass divides its size by the split size. The last pass never splits.
    passes = [
        (min_bytes - min_bytes // 10, max_runs),
        *[(min_bytes, max_runs)] * 6,
        (min_bytes, sys.maxsize),
    ]
    for next_hashed_bytes, limit in passes:
        result = materializer(_sort_buckets(runs, min_bytes, next_hashed_bytes, limit))
        span_dfs.append(
            result.filter("bucket IS NULL").select("doc_id", "start", "end")
        )
        runs = result.filter("bucket IS NOT NULL")
        if runs.isEmpty():
            break
    return union_all(span_dfs)


def remove_duplicate_substrings(
    df: DataFrame,
    min_bytes: int = MIN_BYTES,
    carry: Sequence[str] = (),
    max_bucket_runs: int = MAX_BUCKET_RUNS,
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` bytes that occurs more than once in the corpus.

    All occurrences are removed, so no tie-breaking is needed. Occurrences may overlap or be in the
    same document, never span documents, and are detected in the original input. Matching compares
    bytes, not hashes. Returns the columns of :func:`riskloom.llm.spans.remove_spans` plus ``carry``.

    Null, empty and shorter texts have nothing removed. See :mod:`riskloom.llm.corpus` for the
    handling of null and duplicate ids, long texts, extra columns and empty tables.
    """
    if min_bytes < 1:
        raise ValueError("A repeat needs at least one byte.")
    docs = documents(df, carry)
    with scratch_tables(df.sparkSession, "suffix-dedup") as materializer:
        spans = _find_duplicate_spans(
            docs.select("doc_id", "text"), min_bytes, max_bucket_runs, materializer
        )
        return remove_spans(docs, materialize(merge_spans(spans), "repeats"))
