import pytest

from riskloom.llm.exact_dedup import (
    MODULUS,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.support import reference_exact_duplicates, generate_text
from tests.support import assert_rows_equal


def test_edge_cases_match_reference(odd_rows, odd_texts):
    assert_rows_equal(
        find_exact_duplicates(odd_rows), reference_exact_duplicates(odd_texts)
    )


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_chunk_hashes_combine_into_document_fingerprint(corpus, chunk_bytes):
    text = generate_text(80, 1)
    data = text.replace("\n", " ").encode()
    expected_fingerprint = int.from_bytes(data, "little") % MODULUS
    assert_rows_equal(
        compute_fingerprints(corpus({1: text}), chunk_bytes),
        [(1, len(data), expected_fingerprint)],
    )


def test_resolves_fingerprint_collisions_by_comparing_chunks(corpus):
    texts = {
        doc_id: f"a common start, {doc_id % 5}, and a common end"
        for doc_id in range(12)
    }
    assert_rows_equal(
        find_exact_duplicates(corpus(texts), chunk_bytes=8, modulus=3),
        reference_exact_duplicates(texts),
    )


def test_handles_hot_key_and_large_documents_with_minor_differences(corpus):
    long_text = generate_text(20_000, 2)
    texts = {
        doc_id: "hot" + " \t"[doc_id % 2] * (1 + doc_id % 3) + "text"
        for doc_id in range(500)
    }
    texts |= {
        600: long_text,
        601: long_text.replace(" ", "\r\n "),
        602: long_text[:-1] + "!",
        603: f" {long_text}",
        604: "hot\u00a0text",
    }
    assert_rows_equal(
        find_exact_duplicates(corpus(texts)), reference_exact_duplicates(texts)
    )


def test_empty_input_returns_no_rows(corpus):
    assert find_exact_duplicates(corpus({})).isEmpty()
