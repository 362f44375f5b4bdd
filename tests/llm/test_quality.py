import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from riskloom.llm.quality_classifier import (
    STATISTICS,
    QualityModel,
    compute_document_statistics,
)
from riskloom.llm.quality_rules import (
    QualityRules,
    apply_quality_rules,
    detect_line_violation,
)
from tests.llm.support import reference_split_words, generate_text
from tests.support import assert_rows_equal, get_physical_plan

_BASE_METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
_LABEL_SCHEMA = "doc_id long, quality int"


def _reference_base_metrics(doc_id: int, text: str) -> tuple:
    words = reference_split_words(text)
    lines = [line for line in text.split("\n") if reference_split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_metrics_match_reference_on_edge_cases(odd_rows, odd_texts):
    assert_rows_equal(
        apply_quality_rules(odd_rows).select(*_BASE_METRIC_COLUMNS),
        [_reference_base_metrics(*doc) for doc in odd_texts.items()],
    )


def test_base_metrics_match_reference_on_repetitive_texts(corpus):
    rng = random.Random(0)
    texts = {
        n: "".join(rng.choices(["a ", "#\n", "a\r\n", " \n"], [6, 2, 1, 1], k=n % 60))
        for n in range(300)
    }
    assert_rows_equal(
        apply_quality_rules(corpus(texts)).select(*_BASE_METRIC_COLUMNS),
        [_reference_base_metrics(*doc) for doc in texts.items()],
    )


def test_detects_each_line_violation_type(table):
    # These lines are synthetic, like all low-quality text in this module.
    cases = [
        ("A plain sentence.", None),
        ('"Is it?" she asked, and left', None),
        ("Stop!", None),
        ("今日は晴れ。明日は雨", None),
        (" \t", None),
        ("Read more books, and you will write better ones yourself.", None),
        ("Home | News | About us.", "navigation"),
        ("» Read more.", "navigation"),
        ("All Rights Reserved.", "boilerplate"),
        ("see www.example.com for 3.5 reasons", "punctuation"),
        ("BUY!! NOW!! CHEAP!!", "punctuation"),
        ("great### deal$$$ today.", "punctuation"),
    ]
    lines_df = table("line string, fault string", *cases)
    assert_rows_equal(
        lines_df.select("line", detect_line_violation(col("line"), QualityRules())),
        cases,
    )


def test_removes_failing_lines_and_rejects_documents_with_over_half_removed(corpus):
    clean_text = generate_text(45, 1)
    texts = {
        1: f"{clean_text}\n\n{generate_text(30, 2)}",
        2: f"Home | News | Shop\n{clean_text}\nAll rights reserved.",
        3: f"{clean_text}\n{'x' * len(clean_text)}",
        4: f"{clean_text}\n{'x' * (len(clean_text) + 1)}",
        5: None,
    }
    cleaned_df = apply_quality_rules(corpus(texts)).select(
        "doc_id", "text", "kept", "n_navigation_lines"
    )
    accepted_rows = [
        (1, texts[1], True, 0),
        (2, clean_text, True, 1),
        (3, clean_text, True, 0),
    ]
    assert_rows_equal(
        cleaned_df, [*accepted_rows, (4, clean_text, False, 0), (5, "", False, 0)]
    )


def test_rules_run_in_single_pass_without_python_udfs_or_shuffle(spark):
    docs_df = spark.range(3).selectExpr(
        "id AS doc_id", "string(id) AS text", "id AS kept", "id AS lang"
    )
    accepted_df = apply_quality_rules(docs_df, carry=["kept", "lang"]).where("kept")
    plan = get_physical_plan(accepted_df)
    assert (
        not re.search("Python|Arrow|Pandas|Exchange", plan)
        and plan.count("array_remove(split(") == 1
    )
    assert accepted_df.isEmpty() and apply_quality_rules(docs_df.limit(0)).isEmpty()


def test_scores_match_regularized_qda_formula(table):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, len(STATISTICS)))
    labels = (np.arange(300) % 3 > 0).astype(int)
    features[labels == 0] = 1.2 * features[labels == 0] + 0.3
    stats_df = table(
        "doc_id long, statistics array<double>", *enumerate(features.tolist())
    )
    model = QualityModel.fit(
        stats_df,
        table(_LABEL_SCHEMA, *enumerate(labels.tolist())),
        pooling=0.2,
        shrinkage=0.1,
    )

    covariances = [np.cov(features[labels == label].T, bias=True) for label in (0, 1)]
    pooled = (covariances[0] + 2 * covariances[1]) / 3
    densities = []
    for label, weight in ((0, 101), (1, 201)):
        covariance = 0.9 * (0.8 * covariances[label] + 0.2 * pooled) + 0.1 * np.diag(
            np.diag(pooled)
        )
        centred = features - features[labels == label].mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centred, np.linalg.inv(covariance), centred
        )
        densities.append(
            weight * np.exp(-distances / 2) / np.sqrt(np.linalg.det(covariance))
        )
    scores = model.score(stats_df).orderBy("doc_id").collect()
    assert [row.score for row in scores] == pytest.approx(
        densities[1] / sum(densities), abs=1e-4
    )
    assert all(row.predicted == (row.score >= 0.5) for row in scores)


def test_edge_case_scores_are_finite_with_one_example_per_class(
    odd_rows, odd_texts, table
):
    stats_df = compute_document_statistics(odd_rows)
    scores = (
        QualityModel.fit(stats_df, table(_LABEL_SCHEMA, (102, 0), (103, 1)))
        .score(stats_df)
        .collect()
    )
    assert sorted(row.doc_id for row in scores) == sorted(odd_texts)
    assert all(0 <= row.score <= 1 for row in scores)
    assert {(102, 0), (0, 0), (103, 1)} <= {
        (row.doc_id, row.predicted) for row in scores
    }


def test_ignores_invalid_labels_and_falls_back_to_prior_for_single_class(corpus, table):
    stats_df = compute_document_statistics(
        corpus({doc_id: generate_text(30, doc_id) for doc_id in range(5)})
    )
    labels_df = table(
        _LABEL_SCHEMA,
        (0, 1),
        (0, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, None),
        (4, 7),
        (None, 0),
        (99, 0),
    )
    assert_rows_equal(
        QualityModel.fit(stats_df, labels_df).score(stats_df),
        [(doc_id, 0.75, 1) for doc_id in range(5)],
    )
    empty_df = compute_document_statistics(corpus({}))
    assert QualityModel.fit(empty_df, table(_LABEL_SCHEMA)).score(empty_df).isEmpty()
