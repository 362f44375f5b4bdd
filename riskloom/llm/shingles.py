"""Convert documents to sets of word shingles.

Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer words than the shingle
width produces a single shingle, and a text with no words produces none.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import (
    from_byte_buffers,
    to_byte_buffers,
    is_whitespace,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    rolling_hashes,
    run_start_mask,
    hash_strings,
)


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of word hashes and the word count of each text."""
    data, offsets = to_byte_buffers(pc.ascii_lower(texts))
    is_word_byte = ~is_whitespace(data)
    follows_boundary = np.concatenate(([True], ~is_word_byte))
    follows_boundary[offsets] = True
    is_word_start = is_word_byte & follows_boundary[:-1]
    word_bytes = data[is_word_byte]
    words = from_byte_buffers(
        word_bytes,
        np.append(np.flatnonzero(is_word_start[is_word_byte]), len(word_bytes)),
    ).dictionary_encode()
    word_counts = np.diff(np.searchsorted(np.flatnonzero(is_word_start), offsets))
    return hash_strings(words.dictionary)[words.indices.to_numpy()], word_counts


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes, concatenated in input order, and the size of each set."""
    word_hashes, word_counts = _hash_words(texts)
    offsets = lengths_to_offsets(word_counts + width - 1)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], word_counts)] = word_hashes
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_hashes = mix64(
        rolling_hashes(padded, width)[concat_ranges(offsets[:-1], shingle_counts)]
    )

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets.tolist()):
        shingle_hashes[start:end].sort()
    is_first_occurrence = run_start_mask(shingle_hashes)
    is_first_occurrence[offsets[:-1][shingle_counts > 0]] = True
    return shingle_hashes[is_first_occurrence], np.diff(
        lengths_to_offsets(is_first_occurrence)[offsets]
    )
