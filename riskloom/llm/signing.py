"""Executor-side signature generation and candidate verification for :mod:`riskloom.llm.jaccard_join`."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import iter_blocks, lists
from riskloom.llm.pigeonhole import PigeonholePartitioner, size_to_band
from riskloom.llm.shared_keys import Entries
from riskloom.llm.shingles import hash_shingle_sets, shingle_set
from riskloom.shipping import Batches

# Set-level columns copied to every index entry.
SET_COLUMNS = ["doc_id", "size", "reach", "component"]

_BLOCK_BYTES = 2**20
_INDEXED_BYTES = 2**19
_SEGMENTS_WITH_REPRESENTATIVES = 12


@dataclass(frozen=True)
class SignatureGenerator:
    """Generates signatures for sets of ``width``-word shingles and verifies candidate pairs."""

    width: int
    scheme: PigeonholePartitioner

    def profiles(self, batches: Batches) -> Batches:
        """Yield each set's size and, per band, the number of shared segments required for a possible match."""
        for block in iter_blocks(batches, "text", _BLOCK_BYTES):
            tokens, sizes = hash_shingle_sets(block["text"], self.width)
            set_indices, bands = self.scheme.bands(sizes)
            segments = self.scheme.segments(tokens, sizes, set_indices, bands)
            n_non_empty = np.bincount(
                segments.sets[segments.filled()], minlength=len(set_indices)
            )
            min_shared = n_non_empty - self.scheme.max_difference_in_band(
                sizes[set_indices], bands
            )
            band_profiles = pa.StructArray.from_arrays(
                [bands, n_non_empty, min_shared], ["band", "filled", "needed"]
            )
            profiles_by_set = lists(
                band_profiles, np.searchsorted(set_indices, np.arange(len(sizes) + 1))
            )
            yield block.drop_columns("text").append_column(
                "size", pa.array(sizes)
            ).append_column("signings", profiles_by_set)

    def subsets(self, batches: Batches) -> Iterator[Entries]:
        """Yield the signature of each non-empty segment, with its band as the slot."""
        for block in iter_blocks(batches, "text", _BLOCK_BYTES):
            tokens, sizes = hash_shingle_sets(block["text"], self.width)
            set_indices, bands = self.scheme.bands(sizes)
            segments = self.scheme.segments(tokens, sizes, set_indices, bands)
            is_non_empty = segments.filled()
            set_band_indices = segments.sets[is_non_empty]
            yield Entries(
                segments.signatures[is_non_empty],
                block["doc_id"].to_numpy()[set_indices][set_band_indices],
                bands[set_band_indices],
            )

    def shingles(self, batches: Batches) -> Iterator[Entries]:
        """Yield the hash of each shingle, with its set's size as the slot."""
        for block in iter_blocks(batches, "text", _BLOCK_BYTES):
            tokens, sizes = hash_shingle_sets(block["text"], self.width)
            yield Entries(
                tokens,
                np.repeat(block["doc_id"].to_numpy(), sizes),
                np.repeat(sizes, sizes),
            )

    def entries(self, for_representatives: bool, batches: Batches) -> Batches:
        """Yield an index entry for each ``whole`` segment, including empty ones, and each single-token deletion.

        With ``for_representatives``, yield only the non-empty segments among the first few of each set and band.
        """
        for block in iter_blocks(batches, "text", _INDEXED_BYTES):
            tokens, sizes = hash_shingle_sets(block["text"], self.width)
            set_indices, bands = (
                block["bands"].value_parent_indices().to_numpy(),
                block["bands"].flatten().to_numpy(),
            )
            segments = self.scheme.segments(tokens, sizes, set_indices, bands)
            slack = 2 * self.scheme.segment_counts(bands) - self.scheme.credits(
                sizes[set_indices], bands
            )
            if for_representatives:
                segment_indices = np.flatnonzero(
                    segments.filled()
                    & (segments.numbers < _SEGMENTS_WITH_REPRESENTATIVES)
                )
                signatures = segments.signatures[segment_indices]
            else:
                segment_indices = np.concatenate(
                    (np.arange(len(segments.sets)), segments.segment_of_token)
                )
                signatures = np.concatenate(
                    (segments.signatures, segments.deletion_signatures())
                )
            set_band_indices = segments.sets[segment_indices]
            yield pa.record_batch(
                {
                    **{
                        name: block[name].to_numpy()[set_indices][set_band_indices]
                        for name in SET_COLUMNS
                    },
                    "band": bands[set_band_indices].astype(np.int32),
                    "at_home": (bands == size_to_band(sizes[set_indices]))[
                        set_band_indices
                    ],
                    "spare": slack[set_band_indices].astype(np.int32),
                    "segment": segments.numbers[segment_indices].astype(np.int32),
                    "signature": signatures.view(np.int64),
                    "whole": np.arange(len(segment_indices)) < len(segments.sets),
                }
            )

    def verify(self, pairs: Iterator[dict]) -> Iterator[tuple]:
        """Yield the pairs whose exact Jaccard similarity meets the threshold, with their intersection and union sizes."""
        get_shingles = lru_cache(maxsize=4)(partial(shingle_set, width=self.width))
        for pair in pairs:
            left = get_shingles(pair["data"])
            right = get_shingles(pair["other_data"])
            intersection_size = len(left & right)
            union_size = len(left) + len(right) - intersection_size
            if 100 * intersection_size >= self.scheme.percent * union_size:
                yield pair["doc_id"], pair["other_id"], intersection_size, union_size
