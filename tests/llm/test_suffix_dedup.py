import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.arrays import to_byte_buffers
from riskloom.llm.prefix_free import PrefixFreeParse
from riskloom.llm.suffix_dedup import find_runs, remove_duplicate_substrings
from tests.llm.support import reference_substring_dedup, generate_text

_TEXT_FRAGMENTS = [
    b"a",
    b"b",
    b"\x00",
    b"\xff",
    b"abab",
    *(generate_text(5, seed).encode() for seed in range(4)),
]
_TEXTS_STRATEGY = st.lists(
    st.lists(st.sampled_from(_TEXT_FRAGMENTS), min_size=1, max_size=12).map(b"".join),
    max_size=6,
)


def _assert_matches_reference(result_df, texts, min_bytes):
    expected = reference_substring_dedup(texts, min_bytes)
    rows = result_df.collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans, kept_bytes = expected[row.doc_id]
        assert ([tuple(span) for span in row.spans], row.kept_bytes) == (
            spans,
            kept_bytes,
        )
        assert (row.n_bytes, row.n_removed) == (
            len(texts[row.doc_id].encode()),
            row.n_bytes - len(kept_bytes),
        )
        assert row.text == _decode_without_spans(texts[row.doc_id].encode(), spans)


def _decode_without_spans(data: bytes, spans) -> str:
    bounds = [0, *(offset for span in spans for offset in span), len(data)]
    return "".join(
        data[start:end].decode(errors="ignore")
        for start, end in zip(bounds[::2], bounds[1::2])
    )


@settings(deadline=None, max_examples=200)
@given(_TEXTS_STRATEGY, st.integers(1, 70))
def test_prefix_free_parse_suffix_array_matches_naive_sort(texts, depth):
    data, offsets = to_byte_buffers(pa.array(texts, pa.binary()))
    parse = PrefixFreeParse(data, offsets, depth)
    suffixes = [text[pos : pos + depth] for text in texts for pos in range(len(text))]
    assert [
        suffixes[pos] for pos in parse.suffix_array(np.arange(len(data)))
    ] == sorted(suffixes)

    window_starts = np.flatnonzero([len(suffix) == depth for suffix in suffixes])
    assert parse.first_occurrences(window_starts).tolist() == [
        suffixes.index(suffixes[pos]) for pos in window_starts
    ]


def test_repetitive_text_has_a_small_dictionary():
    data, offsets = to_byte_buffers(
        pa.array([f"{i} {generate_text(300, 1)}" for i in range(50)])
    )
    assert PrefixFreeParse(data, offsets, 200).dictionary.nbytes < len(data) / 10


@settings(deadline=None, max_examples=200)
@given(_TEXTS_STRATEGY, st.integers(1, 30), st.integers(0, 20))
def test_runs_cover_each_window_once_and_equal_windows_share_a_bucket(
    texts, hashed_bytes, extra_bytes
):
    texts, min_bytes = [b"", *texts, b""], hashed_bytes + extra_bytes
    seen, buckets = [], {}
    runs = find_runs(
        *to_byte_buffers(pa.array(texts, pa.binary())), min_bytes, hashed_bytes
    )
    for text_index, start, count, bucket, periodic in zip(*runs):
        windows = [
            texts[text_index][pos : pos + min_bytes]
            for pos in range(start, start + count)
        ]
        assert periodic or len(set(windows)) == count
        assert all(buckets.setdefault(window, bucket) == bucket for window in windows)
        seen += [(text_index, pos) for pos in range(start, start + count)]
    assert seen == [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text) - min_bytes + 1)
    ]


def test_substring_dedup_matches_reference_on_edge_cases(odd_rows, odd_texts):
    _assert_matches_reference(remove_duplicate_substrings(odd_rows), odd_texts, 200)


def test_handles_length_threshold_overlaps_and_document_boundaries(corpus):
    passage = generate_text(200, 1).encode("ascii", "ignore").decode()
    texts = {
        1: f"<{passage[:200]}>",
        2: f"[{passage[:200]}]",
        3: f"<{passage[300:499]}>",
        4: f"[{passage[300:499]}]",
        5: "a" * 200,
        6: "b" * 201,
        7: "é€" * 20_000,
        8: passage[600:700],
        9: passage[700:800],
        10: passage[600:800],
        11: f"é{passage[800:1000]}é",
        12: f"©{passage[800:1000]}è",
    }
    _assert_matches_reference(remove_duplicate_substrings(corpus(texts)), texts, 200)


@pytest.mark.parametrize("min_bytes", [1, 12, 60])
def test_splitting_oversized_buckets_preserves_results(corpus, min_bytes):
    rng = random.Random(min_bytes)
    passage = generate_text(15, 2)
    noise = ["".join(rng.choices("abé", k=rng.randint(0, 40))) for _ in range(200)]
    texts = {
        doc_id: noise[doc_id] + passage[: rng.choice([30, 55, 99])] + noise[-doc_id]
        for doc_id in range(100)
    }
    _assert_matches_reference(
        remove_duplicate_substrings(corpus(texts), min_bytes, max_bucket_runs=3),
        texts,
        min_bytes,
    )


def test_empty_input_returns_empty_result(corpus):
    assert remove_duplicate_substrings(corpus({})).isEmpty()
