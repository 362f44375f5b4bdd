"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over twelve text statistics, transformed to logs and log-odds
so that they are roughly normal. Fitting is a single aggregation over all labelled rows, and its
result size is independent of the corpus size. Scoring needs no shuffle.
"""

import unicodedata
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from operator import eq
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, make_valid_utf8

from riskloom.llm.arrays import iter_blocks, lists
from riskloom.llm.corpus import documents, select_exact_columns
from riskloom.shipping import Batches, map_batches

STATISTICS = (
    "words",
    "chars_per_word",
    "words_per_line",
    "upper_case_share",
    "digit_share",
    "prose_mark_share",
    "other_mark_share",
    "distinct_word_share",
    "distinct_pair_share",
    "stutter_share",
    "closed_line_share",
    "distinct_line_share",
)

_LETTER, _UPPER, _DIGIT, _SPACE, _PROSE_MARK, _OTHER_MARK = _KINDS = range(6)
_LINE_ENDS = (b".", b"?", b"!", b'"')
_BLOCK_BYTES = 4 * 2**20
_MIN_VARIANCE = 1e-6


def _classify_character(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in ".,;:?'\"-()":
        return _PROSE_MARK
    if character.isupper():
        return _UPPER
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _OTHER_MARK
    )


@cache
def _build_char_class_table() -> np.ndarray:
    """Map each UTF-16 code unit to its character class. Non-BMP characters, mostly emoji, count as ``_OTHER_MARK``."""
    return np.array(
        [_classify_character(chr(code_unit)) for code_unit in range(2**16)], np.uint8
    )


def _compute_ratio_counts(text: str) -> list[tuple[int, int]]:
    """Return the (numerator, denominator) counts for each log-ratio in ``STATISTICS``."""
    class_counts = np.bincount(
        _build_char_class_table()[np.frombuffer(text.encode("utf-16-le"), "<u2")],
        minlength=len(_KINDS),
    ).tolist()
    data = text.encode()
    words = data.split()
    lines = [line for line in map(bytes.strip, data.split(b"\n")) if line]
    n_chars = sum(class_counts) - class_counts[_SPACE]
    n_bigrams = max(0, len(words) - 1)
    proportions = [
        *[
            (class_counts[char_class], n_chars)
            for char_class in (_UPPER, _DIGIT, _PROSE_MARK, _OTHER_MARK)
        ],
        (len(set(words)), len(words)),
        (len(set(pairwise(words))), n_bigrams),
        (sum(map(eq, words, words[1:])), n_bigrams),
        (sum(line.endswith(_LINE_ENDS) for line in lines), len(lines)),
        (len(set(lines)), len(lines)),
    ]
    odds = [(count, total - count) for count, total in proportions]
    return [(len(words), 0), (n_chars, len(words)), (len(words), len(lines)), *odds]


def _compute_batch_statistics(batches: Batches) -> Batches:
    for block in iter_blocks(batches, "text", _BLOCK_BYTES):
        log_counts = np.log(
            np.array(
                [_compute_ratio_counts(text) for text in block["text"].to_pylist()]
            )
            + 0.5
        )
        log_ratios = (log_counts[..., 0] - log_counts[..., 1]).ravel()
        offsets = np.arange(len(block) + 1) * len(STATISTICS)
        yield pa.record_batch(
            {"doc_id": block["doc_id"], "statistics": lists(log_ratios, offsets)}
        )


def compute_document_statistics(df: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` feature array that depends only on the document's full text.

    Counts are smoothed, so null and empty texts also have finite statistics. See :mod:`riskloom.llm.corpus`
    for the handling of null and duplicate ids, extra columns and empty tables.
    """
    docs = documents(df).withColumn("text", make_valid_utf8("text"))
    return map_batches(
        docs, _compute_batch_statistics, "doc_id long, statistics array<double>"
    )


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal. Stores the Cholesky factor of its covariance so that tasks need not compute it."""

    mean: np.ndarray
    factor: np.ndarray

    @cached_property
    def _whitening(self) -> np.ndarray:
        return np.linalg.inv(self.factor).T

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log-density of each row, up to a constant that depends only on the dimension."""
        squared_mahalanobis = np.square((features - self.mean) @ self._whitening).sum(
            axis=1
        )
        return -squared_mahalanobis / 2 - np.log(np.diag(self.factor)).sum()


@dataclass(frozen=True)
class _Moments:
    count: int
    mean: np.ndarray
    covariance: np.ndarray


def _compute_class_moments(training_df: DataFrame) -> dict[int, _Moments]:
    features = [col("statistics")[index] for index in range(len(STATISTICS))]
    upper_indices = np.triu_indices(len(features))
    product_aggs = [
        avg(features[row] * features[column]) for row, column in zip(*upper_indices)
    ]
    class_stats = training_df.groupBy("label").agg(
        F.count("*"), array(*map(avg, features)), array(*product_aggs)
    )
    moments = {}
    for label, count, mean, product_means in class_stats.collect():
        second_moment = np.zeros((len(features), len(features)))
        second_moment[upper_indices] = second_moment.T[upper_indices] = product_means
        moments[label] = _Moments(
            count, np.array(mean), second_moment - np.outer(mean, mean)
        )
    return moments


@dataclass(frozen=True)
class QualityModel:
    """A QDA classifier with one Gaussian each for poor and good documents, and the prior log-odds of the good class."""

    poor: Gaussian
    good: Gaussian
    prior: float

    @classmethod
    def fit(
        cls,
        statistics: DataFrame,
        labels: DataFrame,
        pooling: float = 0.05,
        shrinkage: float = 0.05,
    ) -> Self:
        """Fit the model on all documents whose ``quality`` in ``labels`` is 0 or 1.

        Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk
        toward the pooled variances by ``shrinkage``, which keeps it invertible even with few rows.
        Null, invalid and conflicting labels are ignored, and duplicates count once. If either class
        has no examples, every document's score is the smoothed proportion of good examples.
        """
        numeric_labels = select_exact_columns(labels, "doc_id", "quality").withColumn(
            "quality", col("quality").try_cast("double")
        )
        mean_labels = (
            numeric_labels.filter("quality IN (0, 1)")
            .groupBy("doc_id")
            .agg(avg("quality").alias("label"))
        )
        training_df = statistics.select("doc_id", "statistics").join(
            mean_labels.filter("label IN (0, 1)"), "doc_id"
        )
        moments = _compute_class_moments(training_df)
        n_poor, n_good = (
            moments[label].count if label in moments else 0 for label in (0, 1)
        )
        prior = float(np.log((n_good + 1) / (n_poor + 1)))
        if not (n_poor and n_good):
            standard_normal = Gaussian(
                np.zeros(len(STATISTICS)), np.eye(len(STATISTICS))
            )
            return cls(standard_normal, standard_normal, prior)

        pooled_cov = (
            n_poor * moments[0].covariance + n_good * moments[1].covariance
        ) / (n_poor + n_good)

        def fit_regularised_gaussian(class_moments: _Moments) -> Gaussian:
            blended_cov = (
                1 - pooling
            ) * class_moments.covariance + pooling * pooled_cov
            diagonal = np.diag(shrinkage * np.diag(pooled_cov) + _MIN_VARIANCE)
            return Gaussian(
                class_moments.mean,
                np.linalg.cholesky((1 - shrinkage) * blended_cov + diagonal),
            )

        return cls(
            fit_regularised_gaussian(moments[0]),
            fit_regularised_gaussian(moments[1]),
            prior,
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = (
            self.prior
            + self.good.log_density(features)
            - self.poor.log_density(features)
        )
        return np.exp(-np.logaddexp(0, -log_odds))

    def _score(self, batches: Batches) -> Batches:
        for batch in batches:
            features = (
                batch["statistics"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": self.probabilities(features)}
            )

    def score(self, statistics: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (probability of the good class) and ``predicted`` (1 if score >= 0.5, else 0)."""
        scores = map_batches(
            statistics.select("doc_id", "statistics"),
            self._score,
            "doc_id long, score double",
        )
        return scores.withColumn("predicted", (col("score") >= 0.5).cast("int"))
