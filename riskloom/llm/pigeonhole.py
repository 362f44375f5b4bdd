"""Signatures for an exact set similarity join by partitioning the universe (Deng, Li, Wen and Feng, 2015).

Sets in the same size band hash their tokens into the same segments. If two sets differ in at most d
tokens, then for any allocation of d + 1 credits to segments (0, 1 or 2 each), some segment differs
in fewer tokens than it has credits. With one credit, the subsets are equal; with two, they are
equal or deleting one token from one subset gives the other.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import mix64, lengths_to_offsets, concat_ranges


def size_to_band(sizes: np.ndarray) -> np.ndarray:
    """Map set sizes to bands. Band b covers sizes 2 ** (b - 1) to 2 ** b - 1; band 0 holds the empty sets."""
    return np.frexp(sizes)[1].astype(np.int64)


def max_size_in_band(bands: np.ndarray) -> np.ndarray:
    return 2**bands - 1


class Segments(NamedTuple):
    """The segments of a batch of sets, with each token's segment assignment."""

    sets: np.ndarray
    numbers: np.ndarray
    signatures: np.ndarray
    tokens: np.ndarray
    segment_of_token: np.ndarray

    def filled(self) -> np.ndarray:
        return np.bincount(self.segment_of_token, minlength=len(self.sets)) > 0

    def deletion_signatures(self) -> np.ndarray:
        """Return each token's segment signature with that token removed. Signatures are sums, so this subtracts it."""
        return self.signatures[self.segment_of_token] - self.tokens


@dataclass(frozen=True)
class PigeonholePartitioner:
    """Assigns size bands and segments for a Jaccard similarity threshold of ``percent`` / 100.

    Two sets are compared in the smaller set's band, so each set gets signatures for its own band
    and for every lower band that may contain a match.
    """

    percent: int

    def __post_init__(self):
        if not 0 < self.percent <= 100:
            raise ValueError("Expected a similarity above 0 and up to 100 percent.")

    def max_difference(self, sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum size of the symmetric difference between similar sets of these sizes."""
        return (100 - self.percent) * (sizes + other_sizes) // (100 + self.percent)

    def max_difference_in_band(
        self, sizes: np.ndarray, bands: np.ndarray
    ) -> np.ndarray:
        """Return the maximum size of the symmetric difference between a set and any match compared in a band."""
        max_sizes = max_size_in_band(bands)
        return self.max_difference(
            sizes, np.where(sizes > max_sizes, max_sizes, sizes * 100 // self.percent)
        )

    def credits(self, sizes: np.ndarray, bands: np.ndarray) -> np.ndarray:
        """Return the credits a set must allocate to find all matches of equal or smaller size in a band."""
        return (
            self.max_difference(sizes, np.minimum(sizes, max_size_in_band(bands))) + 1
        )

    def segment_counts(self, bands: np.ndarray) -> np.ndarray:
        """Return segments per band: about 20% above the maximum difference, so sets can skip their costliest ones."""
        return self.max_difference_in_band(max_size_in_band(bands), bands) * 6 // 5 + 2

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each non-empty set's index with every band it needs signatures for."""
        min_bands = size_to_band(-(-sizes * self.percent // 100))
        counts = (size_to_band(sizes) - min_bands + 1) * (sizes > 0)
        return np.repeat(np.arange(len(sizes)), counts), concat_ranges(
            min_bands, counts
        )

    def segments(
        self,
        tokens: np.ndarray,
        sizes: np.ndarray,
        set_ids: np.ndarray,
        bands: np.ndarray,
    ) -> Segments:
        """Partition each set into its band's segments. The result's ``sets`` indexes ``set_ids`` and ``bands``."""
        counts = self.segment_counts(bands)
        set_tokens = tokens[
            concat_ranges(lengths_to_offsets(sizes)[set_ids], sizes[set_ids])
        ]
        scaled = (set_tokens >> np.uint64(33)).view(np.int64) * np.repeat(
            counts, sizes[set_ids]
        )
        segment_of_token = np.repeat(
            lengths_to_offsets(counts)[:-1], sizes[set_ids]
        ) + (scaled >> 31)

        segment_ids = concat_ranges(0, counts)
        signatures = mix64(segment_ids * 64 + np.repeat(bands, counts))
        np.add.at(signatures, segment_of_token, set_tokens)
        return Segments(
            np.repeat(np.arange(len(set_ids)), counts),
            segment_ids,
            signatures,
            set_tokens,
            segment_of_token,
        )
