import random
import re
import unicodedata

import pytest

from riskloom.llm import word_windows
from riskloom.llm.line_dedup import (
    PARAGRAPH_RULES,
    PASSAGE_RULES,
    PassageRule,
    remove_duplicate_units,
    repeated_units,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    reference_duplicate_passages,
    generate_text,
    words,
)
from tests.support import assert_rows_equal


def _reference_line_dedup(texts):
    seen, cleaned = set(), {}
    for doc_id in sorted(texts):
        cleaned[doc_id] = ""
        for line in re.split("(?<=\n)", texts[doc_id]):
            dedup_key = tuple(unicodedata.normalize("NFKC", line).casefold().split())
            cleaned[doc_id] += "" if dedup_key and dedup_key in seen else line
            seen.add(dedup_key)
    return cleaned


def test_line_dedup_matches_reference_on_edge_cases(odd_rows, odd_texts):
    assert_rows_equal(
        remove_duplicate_units(odd_rows).select("doc_id", "text"),
        _reference_line_dedup(odd_texts).items(),
    )


def test_removes_duplicate_lines_and_reports_original_offsets(corpus):
    docs_df = corpus(
        {1: "Café menu\n\nown\nown", 2: "é\n  CAFE\u0301   menu\r\n\nown\nlast"}
    )
    assert_rows_equal(
        repeated_units(docs_df),
        [(1, 16, 19, 1, 12), (2, 3, 20, 1, 0), (2, 21, 25, 1, 12)],
    )
    deduped_df = remove_duplicate_units(docs_df).select(
        "doc_id", "text", "n_bytes", "n_removed"
    )
    assert_rows_equal(
        deduped_df, [(1, "Café menu\n\nown\n", 19, 3), (2, "é\n\nlast", 29, 21)]
    )


def test_rank_takes_precedence_over_doc_id_with_nulls_last(table):
    docs_df = table(
        "doc_id long, text string, rank int",
        (1, "a", None),
        (2, "a", 7),
        (3, "a", 5),
        (4, "a", 5),
    )
    deduped_df = remove_duplicate_units(docs_df, rank_by="rank").select(
        "doc_id", "text"
    )
    assert_rows_equal(deduped_df, [(1, ""), (2, ""), (3, "a"), (4, "")])


def test_paragraph_dedup_removes_only_whole_paragraphs(corpus):
    deduped_df = remove_duplicate_units(
        corpus({1: "a\nb\n\nc", 2: "a\nc\n \na\nb\n\n\nd"}), PARAGRAPH_RULES
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(1, "a\nb\n\nc"), (2, "a\nc\n \nd")]
    )


def test_passage_dedup_removes_inline_duplicates_and_keeps_short_phrases(corpus):
    passage = generate_text(45, 1)
    phrase = "Thanks for reading.\n"
    texts = {
        1: phrase + passage,
        2: f"{phrase}Mine.\n{passage}",
        3: f"{phrase}Before it. {passage} After it.",
    }
    deduped_df = remove_duplicate_units(corpus(texts), PASSAGE_RULES).select(
        "doc_id", "text"
    )
    assert_rows_equal(
        deduped_df,
        [(1, texts[1]), (2, f"{phrase}Mine.\n"), (3, f"{phrase}Before it. After it.")],
    )


def test_removes_whole_passages_regardless_of_sentence_boundaries(corpus):
    head, middle, tail = (" ".join(words(20, seed)) for seed in (1, 2, 3))
    multi_sentence = f"{head}. {middle}. {tail}"
    unpunctuated, shortest, too_short = (
        " ".join(words(count, count)) for count in (60, 25, 24)
    )
    passages = dict(enumerate([multi_sentence, unpunctuated, shortest, too_short]))
    originals = {
        doc_id: f"First {passage} here." for doc_id, passage in passages.items()
    }
    duplicates = {
        10 + doc_id: f"Then {passage} again." for doc_id, passage in passages.items()
    }
    deduped_df = remove_duplicate_units(
        corpus(originals | duplicates), PASSAGE_RULES
    ).select("doc_id", "text")
    assert_rows_equal(
        deduped_df,
        (originals | duplicates | dict.fromkeys([10, 11, 12], "Then again.")).items(),
    )


@pytest.mark.parametrize(("min_words", "max_runs"), [(1, 256), (6, 3), (25, 256)])
def test_passage_dedup_matches_brute_force_reference(
    corpus, monkeypatch, odd_texts, min_words, max_runs
):
    monkeypatch.setattr(word_windows, "MAX_BUCKET_RUNS", max_runs)
    # Synthetic data: periodic texts, texts with a two-word vocabulary, and duplicates differing in case and spacing.
    repetitive = [
        "spam " * 400,
        "a b c " * 40,
        *(" ".join(random.Random(n).choices("ab", k=n)) for n in range(80)),
    ]
    variants = [
        " ".join(unicodedata.normalize("NFD", text).upper().split())
        for text in [*EDGE_CASE_TEXTS, generate_text(90, 3)]
    ]
    texts = odd_texts | dict(enumerate([*repetitive, *variants], 200))
    deduped = remove_duplicate_units(corpus(texts), [PassageRule(min_words)]).collect()
    assert {
        row.doc_id: list(map(tuple, row.spans)) for row in deduped
    } == reference_duplicate_passages(texts, min_words)


@pytest.mark.parametrize("max_runs", [1, 256])
def test_passage_dedup_keeps_top_ranked_occurrence(table, monkeypatch, max_runs):
    monkeypatch.setattr(word_windows, "MAX_BUCKET_RUNS", max_runs)
    rows = (1, "a b c", None), (2, "a b c", "y"), (3, "é a b c", "x"), (4, "a b c", "x")
    duplicates_df = repeated_units(
        table("doc_id long, text string, rank string", *rows), [PassageRule(3)], "rank"
    )
    assert_rows_equal(duplicates_df, [(doc_id, 0, 5, 3, 3) for doc_id in (1, 2, 4)])


def test_line_shared_by_all_documents_is_kept_once(corpus):
    texts = {doc_id: f"everywhere\nonly {doc_id}\neverywhere" for doc_id in range(2000)}
    assert_rows_equal(
        remove_duplicate_units(corpus(texts)).select("doc_id", "text"),
        _reference_line_dedup(texts).items(),
    )


def test_empty_input_returns_empty_result(corpus):
    assert remove_duplicate_units(corpus({})).isEmpty()
    assert remove_duplicate_units(corpus({}), PASSAGE_RULES).isEmpty()
