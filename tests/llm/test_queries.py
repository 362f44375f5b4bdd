"""Integration tests for the built-in queries and the corpus pipeline on a full dataset."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from riskloom.llm import queries, queries_sql
from riskloom.llm.tasks import materialize
from riskloom.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import (
    ids_of,
    reference_duplicate_passages,
    reference_substring_dedup,
    generate_text,
)
from tests.support import assert_matches_sql, assert_rows_equal, connect_duckdb


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def tables(folder):
    with connect_duckdb(folder) as connection:
        yield connection


@pytest.fixture(scope="module")
def texts(tables):
    return dict(
        tables.sql(
            "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
        ).fetchall()
    )


@pytest.fixture(scope="module")
def labels(tables):
    return dict(
        tables.sql(
            "SELECT doc_id, quality FROM labels WHERE quality IS NOT NULL"
        ).fetchall()
    )


def _sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@pytest.mark.parametrize(
    "query", [queries.exact_copies, queries.warc_round_trip, queries.near_copies]
)
def test_query_matches_reference_sql(spark, folder, tables, query):
    assert_matches_sql(
        query(spark, folder), tables, getattr(queries_sql, query.__name__.upper())
    )


def test_token_digests_match_reference_tokenizer(spark, folder, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.WORD_TOKENIZER))
    ids_by_doc = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in texts.items()
    }
    digests = [
        (
            doc_id,
            len(ids),
            _sha256(" ".join(map(str, ids))),
            _sha256(tokenizer.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in ids_by_doc.items()
    ]
    assert_rows_equal(queries.bpe_round_trip(spark, folder), digests)

    sizes = [len(ids) + 1 for ids in ids_by_doc.values()]
    checksums = [
        zlib.crc32(np.array([*ids, 1], "<u4").tobytes()) for ids in ids_by_doc.values()
    ]
    assert_rows_equal(
        queries.token_file_round_trip(spark, folder),
        zip(ids_by_doc, accumulate(sizes, initial=0), sizes, checksums),
    )


def test_packed_sequences_have_little_padding(spark, folder):
    packed_df = queries.packed_sequences(spark, folder)
    assert (
        packed_df.selectExpr(
            "sum(length) / 2048 / count(DISTINCT sequence_id)"
        ).first()[0]
        > 0.96
    )


def test_repeated_strings_match_brute_force_reference(spark, folder, texts):
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            _sha256(kept_bytes),
        )
        for doc_id, (spans, kept_bytes) in reference_substring_dedup(texts, 200).items()
    ]
    assert_rows_equal(queries.repeated_strings(spark, folder), expected)


def test_quality_scores_are_accurate_on_held_out_labels(spark, folder, labels):
    scores = queries.quality_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1)
        for row in scores
    )
    for label in (0, 1):
        held_out = [
            row for row in scores if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out]) > 0.9


def test_quality_verdicts_accept_high_quality_and_reject_low_quality_documents(
    spark, folder, labels
):
    verdicts = queries.quality_verdicts(spark, folder).collect()
    assert all(
        row.kept
        for row in verdicts
        if labels.get(row.doc_id) == 1 and not row.base_failed
    )
    assert np.mean([row.kept for row in verdicts if labels.get(row.doc_id) == 0]) < 0.1


def test_passage_dedup_detects_duplicates_and_leaves_other_documents_unchanged(
    spark, folder, texts
):
    def find_docs_with_duplicate_ngrams(n: int) -> set[int]:
        first_seen, doc_ids = {}, set()
        for doc_id, text in texts.items():
            words = text.casefold().split()
            for pos in range(len(words) - n + 1):
                if first_seen.setdefault(
                    hash(tuple(words[pos : pos + n])), (doc_id, pos)
                ) != (doc_id, pos):
                    doc_ids.add(doc_id)
        return doc_ids

    deduped = queries.repeated_passages(spark, folder).collect()
    changed_ids = {row.doc_id for row in deduped if row.text != texts[row.doc_id]}
    long_duplicate_ids = find_docs_with_duplicate_ngrams(51)
    assert len(changed_ids & long_duplicate_ids) > 0.95 * len(long_duplicate_ids)
    assert changed_ids <= find_docs_with_duplicate_ngrams(5)


def test_every_duplicate_passage_is_fully_removed(spark, folder, texts):
    removed_spans = {
        row.doc_id: row.spans
        for row in queries.repeated_passages(spark, folder).collect()
    }
    passages = [
        (doc_id, *span)
        for doc_id, spans in reference_duplicate_passages(texts, 25).items()
        for span in spans
    ]
    missed = [
        (doc_id, start, end)
        for doc_id, start, end in passages
        if not any(
            span.start <= start and end <= span.end for span in removed_spans[doc_id]
        )
    ]
    assert passages and not missed


def test_pipeline_applies_every_stage(spark, table, tmp_path):
    first = generate_text(400, 1)
    second = generate_text(100, 2)
    third = generate_text(100, 3)
    passage = generate_text(60, 4)
    texts = {
        1: f"Home | News | Shop\n{first}",
        2: first.replace(" ", "  "),
        3: f"{first} One more sentence.",
        4: f"{second}\n{passage}",
        5: f"{passage} {third}",
        6: "spam " * 100,
        7: None,
    }
    rows = [(doc_id, text, "en", None, 0) for doc_id, text in texts.items()]
    docs_df = table(
        "doc_id long, text string, lang string, source string, n_chars long", *rows
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))

    ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect():
        ids_by_doc.setdefault(piece.doc_id, []).extend(ids_of(piece.ids))
    decode = Tokenizer.from_file(resolve_tokenizer_path(queries.BYTE_TOKENIZER)).decode
    assert {doc_id: decode(ids[:-1]) for doc_id, ids in ids_by_doc.items()} == {
        1: first,
        4: f"{second}\n",
        5: f" {third}",
    }


@pytest.mark.parametrize(
    ("name", "dropped"),
    [
        ("quality_rules", {*range(11), 102, 104}),
        ("exact_dedup", {2, 100, 102}),
        ("jaccard_join", {100}),
        ("suffix_dedup", set()),
        ("packing", set()),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(
    spark, odd_rows, odd_texts, name, dropped
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result = materialize(
        stage(spark, odd_rows.selectExpr("*", "string(NULL) AS lang"), ""), name
    )
    assert {row.doc_id for row in result.select("doc_id").collect()} == set(
        odd_texts
    ) - dropped
    if name != "packing":
        assert tuple(
            result.columns
        ) == corpus_pipeline.COLUMNS and result.count() == len(odd_texts) - len(dropped)
    assert stage(spark, odd_rows.limit(0), "").isEmpty()
