"""Tests for running totals, PR AUC, threshold sweeps and calibration."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import desc, lit

from riskloom.operators import calibration
from riskloom.operators.calibration import fit_calibration, compute_reliability_curve
from riskloom.operators.running import with_running_totals
from riskloom.plans.dataset_sql import query
from riskloom.plans.evaluation import calibrate_scores, pr_auc_binned, score_reliability
from riskloom.plans.evaluation_sql import LABELLED_SCORES, PR_AUC
from riskloom.runtime import session_settings
from tests.support import assert_rows_equal

CASE = "tag string, p_fraud double, label double"


@pytest.fixture
def many_slices(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_running_totals_span_partitions_and_handle_null_group_keys(spark, many_slices):
    df = spark.range(3000).selectExpr("id", "if(id < 2000, NULL, id DIV 500) AS group")
    totals_df = with_running_totals(df, ["group"], [desc("id")], place=lit(1))
    expected = [
        (row_id, max(2000, (row_id // 500 + 1) * 500) - row_id)
        for row_id in range(3000)
    ]
    assert_rows_equal(totals_df.select("id", "place"), expected)


def test_binned_pr_auc_approximates_exact_pr_auc(spark, data_dir, duck):
    expected = [
        (*row[:3], pytest.approx(row[3], abs=0.01))
        for row in sorted(duck.sql(PR_AUC).fetchall())
    ]
    assert sorted(pr_auc_binned(spark, data_dir).collect()) == expected


def assert_maximum_likelihood(fit, pairs):
    """Assert that the gradient is zero at the fit, which implies a maximum because the log-likelihood is concave."""
    scores, labels = np.array(pairs).T
    clipped_scores = scores.clip(0.000001, 0.999999)
    logits = np.log(clipped_scores / (1 - clipped_scores))
    residuals = labels - np.exp(-np.logaddexp(0, -(fit.slope * logits + fit.intercept)))
    assert (fit.cases, fit.frauds) == (len(labels), labels.sum())
    assert [residuals.sum(), (residuals * logits).sum()] == pytest.approx(
        [0, 0], abs=1e-8
    )


def test_calibration_returns_mle_or_null_when_none_exists(table):
    groups_with_mle = {
        "barely_overlapping": [(0.0, 0.0)] * 50
        + [(0.5, 1.0), (0.5001, 0.0)]
        + [(1.0, 1.0)] * 50,
        "rare_outlier": [(0.1, 0.0)] * 2000
        + [(0.1, 1.0), (0.99, 0.0)]
        + [(0.99, 1.0)] * 5,
        "nearly_equal": [(0.5, 0.0), (0.5, 1.0), (0.5, 0.0)]
        + [(0.5 + 1e-9, float(n == 0)) for n in range(3)],
        "reversed": [
            (0.2, 1.0),
            (0.2, 1.0),
            (0.2, 0.0),
            (0.7, 1.0),
            (0.7, 0.0),
            (0.9, 0.0),
        ],
    }
    groups_without_mle = {
        "one_class": [(0.2, 0.0), (0.7, 0.0)],
        "separated": [(0.2, 1.0), (0.7, 0.0)],
        "touching": [(0.2, 0.0), (0.5, 0.0), (0.5, 1.0), (0.7, 1.0)],
        "equal_once_limited": [(0.0, 1.0), (1e-8, 0.0), (1e-7, 1.0)],
    }
    df = table(
        CASE,
        *[
            (tag, *pair)
            for tag, pairs in (groups_with_mle | groups_without_mle).items()
            for pair in pairs
        ],
    )
    fits = {row.tag: row for row in fit_calibration(df, ["tag"]).collect()}
    for tag, pairs in groups_with_mle.items():
        assert_maximum_likelihood(fits[tag], pairs)
    assert {(fits[tag].slope, fits[tag].intercept) for tag in groups_without_mle} == {
        (None, None)
    }


def test_calibrate_scores_maximizes_likelihood_per_model(spark, data_dir, duck):
    fits = {row.model_tag: row for row in calibrate_scores(spark, data_dir).collect()}
    for tag in ("r1", "r2"):
        pairs = duck.sql(
            query(
                LABELLED_SCORES,
                select=f"SELECT score, isfraud FROM cases WHERE model_tag = '{tag}'",
            )
        ).fetchall()
        assert_maximum_likelihood(fits[tag], pairs)


@pytest.mark.parametrize("broadcast_groups", [100, 0])
def test_calibration_matches_fraud_rates_for_two_distinct_scores(
    table, monkeypatch, broadcast_groups
):
    monkeypatch.setattr(calibration, "_BROADCAST_GROUPS", broadcast_groups)
    rows = [
        ("a", 0.25, 1.0),
        *[("a", 0.25, 0.0)] * 9,
        ("a", 1.0, 1.0),
        ("a", 1.0, 0.0),
        (None, 0.5, 0.0),
    ]
    expected = [
        ("a", 2, 10, 0.1, 0.25, 0.1),
        ("a", 9, 2, 0.5, 1.0, 0.5),
        (None, 5, 1, 0.0, 0.5, None),
    ]
    assert_rows_equal(compute_reliability_curve(table(CASE, *rows), ["tag"]), expected)


def test_calibrated_scores_sum_to_fraud_count_when_raw_scores_overestimate(
    spark, data_dir, duck
):
    fraud_counts = {tag: count for tag, _, count, _ in duck.sql(PR_AUC).fetchall()}
    buckets = score_reliability(spark, data_dir).filter("model_tag = 'r2'").collect()
    assert sum(row.cases * row.fraud_rate for row in buckets) == pytest.approx(
        fraud_counts["r2"]
    )
    assert sum(row.cases * row.mean_calibrated for row in buckets) == pytest.approx(
        fraud_counts["r2"]
    )
    assert sum(row.cases * row.mean_score for row in buckets) > fraud_counts["r2"]
