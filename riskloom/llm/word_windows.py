"""Find every n-word window (word n-gram) that duplicates an earlier one, at any offset.

One row per window would be many times larger than the text, so windows are shuffled in runs:

1. A window's bucket is its minimizer: the smallest hash among its half-length sub-windows, which
   identical windows share. Consecutive windows with the same minimizer form a run, and the windows
   within a run are all distinct.
2. A run that is alone in its bucket has no duplicates. Digests and offsets are computed only for
   the remaining runs.
3. All runs in a bucket are processed by one task. Runs in a skewed bucket are instead exploded to
   one row per window, so that they can be reduced by digest and salted.
"""

import unicodedata
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, collect_list, struct

from riskloom.llm.arrays import (
    iter_blocks,
    from_byte_buffers,
    to_byte_buffers,
    is_whitespace,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    align_batches_by_key,
)
from riskloom.llm.corpus import total_bytes
from riskloom.llm.groups import join_groups
from riskloom.llm.shared_keys import Entries, find_shared_entries
from riskloom.llm.tasks import Materializer, with_memory_release
from riskloom.shipping import Batches, map_batches

MAX_BUCKET_RUNS = 256

_BLOCK_BYTES = 2 * 2**20
_TYPICAL_WORD_BYTES = 6
_WINDOW = np.dtype([("digest", "<u8"), ("start", "<i4"), ("end", "<i4")])
_WIDE_SPACES = [
    space.encode() for space in map(chr, range(0x80, 0x3001)) if space.isspace()
]


class Words(NamedTuple):
    """Tokenized texts: word hashes, byte spans including trailing spaces, and the index of each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class Matches(NamedTuple):
    """Duplicate spans (``later``) and windows from skewed buckets (``crowded``) still to be compared by digest."""

    later: DataFrame
    crowded: DataFrame


def _whitespace_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes of characters that ``str.split`` treats as whitespace."""
    mask = is_whitespace(data) | ((data >= 0x1C) & (data <= 0x1F))
    lead_byte_indices = np.flatnonzero(
        (data == 0xC2) | ((data >= 0xE1) & (data <= 0xE3))
    )
    for space in _WIDE_SPACES:
        starts = lead_byte_indices[lead_byte_indices + len(space) <= len(data)]
        for offset, byte in enumerate(space):
            starts = starts[data[starts + offset] == byte]
        mask[starts[:, None] + np.arange(len(space))] = True
    return mask


def _hash_word(word: bytes) -> int:
    if word.isascii():
        return xxhash.xxh3_64_intdigest(word.lower())
    return xxhash.xxh3_64_intdigest(
        unicodedata.normalize("NFKC", word.decode(errors="replace")).casefold().encode()
    )


def _words(texts: pa.Array) -> Words:
    data, offsets = to_byte_buffers(texts)
    is_word_byte = ~_whitespace_mask(data)
    follows_separator = np.concatenate(([True], ~is_word_byte))
    follows_separator[offsets] = True
    is_word_start = is_word_byte & follows_separator[:-1]
    word_bytes = data[is_word_byte]
    words = from_byte_buffers(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    ).dictionary_encode()
    hashes = np.fromiter(map(_hash_word, words.dictionary.to_numpy(False)), np.uint64)[
        words.indices.to_numpy()
    ]

    is_boundary = np.append(is_word_start | (data == 0x0A) | (data == 0x0D), True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = is_word_start[boundaries[:-1]]
    starts = boundaries[:-1][is_word]
    ends = boundaries[1:][is_word]
    word_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(word_offsets))
    return Words(hashes, starts - text_starts, ends - text_starts, word_offsets)


def _generate_run_entries(width: int, batches: Batches) -> Iterator[Entries]:
    """Yield each run's bucket, with its first word index and window count packed into the slot."""
    for block in iter_blocks(batches, "data", _BLOCK_BYTES):
        words = _words(block["data"])
        window_counts = np.maximum(0, np.diff(words.offsets) - width + 1)
        if not window_counts.any():
            continue
        subwindow_hashes = rolling_hashes(words.hashes, width - width // 2)
        buckets = subwindow_hashes[: len(words.hashes) - width + 1].copy()
        for shift in range(1, width // 2 + 1):
            np.minimum(
                buckets, subwindow_hashes[shift : shift + len(buckets)], out=buckets
            )

        # A run ends when its minimizer leaves the window, even if the same sub-window recurs, as in repetitive text.
        is_run_start = run_start_mask(buckets) | np.roll(
            buckets == subwindow_hashes[: len(buckets)], 1
        )
        is_run_start[words.offsets[:-1][window_counts > 0]] = True
        window_starts = concat_ranges(words.offsets[:-1], window_counts)
        run_offsets = np.flatnonzero(is_run_start[window_starts])
        run_starts = window_starts[run_offsets]
        run_lengths = np.diff(run_offsets, append=len(window_starts))
        doc_indices = np.searchsorted(words.offsets, run_starts, "right") - 1
        slots = (run_starts - words.offsets[doc_indices]) * width + run_lengths - 1
        yield Entries(
            buckets[run_starts], block["doc_id"].to_numpy()[doc_indices], slots
        )


def _digest_runs(width: int, batches: Batches) -> Batches:
    for block in iter_blocks(batches, "data", _BLOCK_BYTES):
        words = _words(block["data"])
        runs = block["runs"].flatten()
        doc_indices = np.repeat(
            np.arange(len(block)), block["runs"].value_lengths().to_numpy()
        )
        word_indices, extra_windows = np.divmod(runs.field("slot").to_numpy(), width)
        window_starts = concat_ranges(
            words.offsets[doc_indices] + word_indices, extra_windows + 1
        )
        windows = np.empty(len(window_starts), _WINDOW)
        windows["digest"] = rolling_hashes(words.hashes, width)[window_starts]
        windows["start"], windows["end"] = (
            words.starts[window_starts],
            words.ends[window_starts + width - 1],
        )
        packed_windows = from_byte_buffers(
            windows.view(np.uint8),
            lengths_to_offsets(extra_windows + 1) * _WINDOW.itemsize,
        ).cast(pa.binary())
        doc_columns = {
            name: block[name].take(doc_indices) for name in ("doc_id", "rank")
        }
        yield pa.record_batch(
            {
                **doc_columns,
                "number": word_indices,
                "bucket": runs.field("key"),
                "windows": packed_windows,
            }
        )


def _find_candidate_runs(docs: DataFrame, width: int, doc_schema: str) -> DataFrame:
    estimated_runs = (
        2 * total_bytes(docs, "data") // (_TYPICAL_WORD_BYTES * (width // 2 + 2))
    )
    shared_entries = find_shared_entries(
        docs.select("doc_id", "data"),
        partial(_generate_run_entries, width),
        estimated_runs,
    )
    runs_by_doc = (
        shared_entries.repartition("doc_id")
        .groupBy("doc_id")
        .agg(collect_list(struct("slot", "key")).alias("runs"))
    )
    compute_digests = with_memory_release(partial(_digest_runs, width))
    schema = f"{doc_schema}, number long, bucket long, windows binary"
    return map_batches(
        docs.join(runs_by_doc.hint("merge"), "doc_id"), compute_digests, schema
    )


def _flatten_windows(runs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked windows and the run index of each window."""
    data, offsets = to_byte_buffers(runs["windows"])
    return data.view(_WINDOW), np.repeat(
        np.arange(len(runs)), np.diff(offsets) // _WINDOW.itemsize
    )


def _find_duplicate_spans(batches: Batches) -> Batches:
    """Yield spans of windows that duplicate an earlier span. Runs must be sorted by bucket, then earliest first."""
    for runs in iter_blocks(
        align_batches_by_key(batches, "bucket"),
        "windows",
        _BLOCK_BYTES,
        keep_together="bucket",
    ):
        windows, run_indices = _flatten_windows(runs)
        order = np.argsort(windows["digest"], kind="stable")
        is_first_occurrence = run_start_mask(windows["digest"][order]) | run_start_mask(
            runs["bucket"].to_numpy()[run_indices[order]]
        )
        canonical_indices = np.empty_like(order)
        canonical_indices[order] = order[is_first_occurrence][
            np.cumsum(is_first_occurrence) - 1
        ]

        lag = np.arange(len(canonical_indices)) - canonical_indices
        is_boundary = (
            run_start_mask(lag)
            | run_start_mask(run_indices)
            | run_start_mask(run_indices[canonical_indices])
        )
        is_span_start = (lag > 0) & is_boundary
        is_span_end = (lag > 0) & np.roll(is_boundary, -1)
        doc_ids = runs["doc_id"].to_numpy()[run_indices]
        starts = windows["start"]
        spans = {
            "doc_id": doc_ids[is_span_start],
            "start": starts[is_span_start],
            "end": windows["end"][is_span_end],
        }
        yield pa.record_batch(
            {
                **spans,
                "kept_doc_id": doc_ids[canonical_indices[is_span_start]],
                "kept_start": starts[canonical_indices[is_span_start]],
            }
        )


def _explode_windows(batches: Batches) -> Batches:
    for runs in iter_blocks(batches, "windows", _BLOCK_BYTES):
        windows, run_indices = _flatten_windows(runs)
        pairs = np.column_stack(
            (runs["bucket"].to_numpy().view(np.uint64)[run_indices], windows["digest"])
        )
        digests = from_byte_buffers(
            pairs.ravel().view(np.uint8), np.arange(len(pairs) + 1) * 2 * pairs.itemsize
        )
        doc_columns = {
            name: runs[name].take(run_indices) for name in ("doc_id", "rank")
        }
        span_columns = {name: windows[name].copy() for name in ("start", "end")}
        yield pa.record_batch(
            {**doc_columns, **span_columns, "digest": digests.cast(pa.binary())}
        )


def match_windows(docs: DataFrame, width: int, materialize: Materializer) -> Matches:
    """Compare all windows of ``width`` words in ``docs``, which has ``doc_id``, ``rank`` and ``data`` (text bytes).

    Both results have ``doc_id``, ``start`` and ``end``. Duplicate spans add the ``kept_doc_id`` and
    ``kept_start`` of the earliest occurrence. Windows from skewed buckets add ``rank`` and ``digest``.
    """
    if width < 1:
        raise ValueError("A window needs at least one word.")
    doc_schema = f"doc_id long, rank {dict(docs.dtypes)['rank']}"
    runs = materialize(_find_candidate_runs(docs, width, doc_schema))
    skewed_buckets = materialize(
        runs.groupBy("bucket").count().filter(col("count") > MAX_BUCKET_RUNS)
    )
    join_skewed_buckets = partial(
        join_groups, runs, skewed_buckets, ["bucket"], ["doc_id", "number"]
    )
    sort_keys = "bucket", asc_nulls_last("rank"), "doc_id", "number"
    sorted_runs = (
        join_skewed_buckets("left_anti")
        .repartition("bucket")
        .sortWithinPartitions(*sort_keys)
    )
    return Matches(
        map_batches(
            sorted_runs,
            _find_duplicate_spans,
            "doc_id long, start int, end int, kept_doc_id long, kept_start int",
        ),
        map_batches(
            join_skewed_buckets("left_semi"),
            _explode_windows,
            f"{doc_schema}, start int, end int, digest binary",
        ),
    )
