"""Vectorised helpers for processing Arrow batches inside tasks.

Nested lists are stored as a flat values array plus ``offsets`` marking where each list starts and ends.
"""

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from riskloom.shipping import Batches

HASH_BASE = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def repeated_run_mask(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in runs longer than one, given the output of :func:`run_start_mask`."""
    return ~(is_run_start & np.roll(is_run_start, -1))


def to_byte_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a string or binary array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from its buffers. This is the zero-copy inverse of :func:`to_byte_buffers`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def take_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Copy the given ranges of ``data`` into a binary array. Ranges may overlap."""
    return from_byte_buffers(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, strings.to_numpy(False)), np.uint64, len(strings)
    )


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Compute the polynomial hash of each sliding window of ``width`` 64-bit symbols in O(log(width)) passes."""
    if len(symbols) < width:
        return symbols[:0]
    if width == 1:
        return symbols
    right_width = 1 if width % 2 else width // 2
    left_hashes = rolling_hashes(symbols, width - right_width)
    hashes = left_hashes[:-right_width] * np.uint64(pow(HASH_BASE, right_width, 2**64))
    hashes += (symbols if width % 2 else left_hashes)[width - right_width :]
    return hashes


_BYTE_SYMBOLS = mix64(np.arange(1, 257))


def rolling_byte_hashes(data: np.ndarray, width: int) -> np.ndarray:
    return rolling_hashes(_BYTE_SYMBOLS.take(data), width)


def packed(values: np.ndarray) -> bytes:
    """Compress fixed-width values for a shuffle, splitting them into byte planes so small numbers compress well."""
    byte_planes = (
        np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.dtype.itemsize).T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def unpack_array(blob: bytes, dtype: np.dtype | type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(blob), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return byte_planes.T.copy().reshape(-1).view(dtype)


def _find_block_starts(
    strings: pa.Array, block_bytes: int, candidate_starts: np.ndarray
) -> list[int]:
    _, offsets = to_byte_buffers(strings)
    return candidate_starts[
        run_start_mask(offsets[candidate_starts] // block_bytes)
    ].tolist()


def iter_blocks(
    batches: Iterable[pa.RecordBatch],
    column: str,
    block_bytes: int,
    keep_together: str = "",
) -> Batches:
    """Split batches into blocks with about ``block_bytes`` of ``column`` data to bound task memory.

    If ``keep_together`` names an integer column, batches are split only where its value changes.
    """
    for batch in filter(len, batches):
        keys = (
            batch[keep_together].to_numpy() if keep_together else np.arange(len(batch))
        )
        starts = _find_block_starts(
            batch[column], block_bytes, np.flatnonzero(run_start_mask(keys))
        )
        for start, end in pairwise([*starts, len(batch)]):
            yield batch.slice(start, end - start)


def align_batches_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Batches:
    """Realign batch boundaries so consecutive rows with the same integer ``key`` stay in one batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_run_start = int(np.flatnonzero(run_start_mask(batch[key].to_numpy()))[-1])
        if last_run_start or (pending and pending[-1][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_run_start)])
            pending = []
        pending.append(batch.slice(last_run_start))
    if pending:
        yield pa.concat_batches(pending)
