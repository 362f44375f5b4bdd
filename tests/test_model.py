"""Tests for scoring, explaining, refitting, saving and loading a model."""

import math
import random
from dataclasses import replace
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from riskloom.model.diagnostics import alert_reasons, loss_by_tree_count
from riskloom.model.fraud_model import FraudModel
from riskloom.model.refitting import refit_leaves
from riskloom.model.trees import Ensemble
from riskloom.plans.predictions import score_batch
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    p_fraud,
    get_physical_plan,
    build_toy_model,
)

PAYMENT_SCHEMA = (
    "transactionid bigint, deviceinfo string, card1 bigint, transactionamt double"
)


def test_scoring_imputes_encodes_and_evaluates_trees(table):
    margins = {
        (1, "phone", 1, 100.0): -1.2,
        (2, "Phone", None, 100.5): 1.3,
        (3, None, 1, None): -0.7,
        (4, "phone", 1, NAN): -1.2,
        (5, "phone", 1, INF): 0.8,
    }
    scored_df = build_toy_model().score(
        table(PAYMENT_SCHEMA, *margins), "transactionid"
    )
    expected = [
        (row[0], m, p_fraud(m), float(m > 0), [1 - p_fraud(m), p_fraud(m)])
        for row, m in margins.items()
    ]
    assert_rows_equal(scored_df, expected)


def test_model_with_1000_trees_compiles(table):
    stump = build_toy_model().trees.first(1).nodes
    nodes = [
        node._replace(node_path=f"{n}{node.node_path[1:]}", tree_no=n)
        for n in range(1000)
        for node in stump
    ]
    df = table(PAYMENT_SCHEMA, (1, "phone", 1, 500.0)).repartition(2)
    assert (
        replace(build_toy_model(), trees=Ensemble(nodes)).score(df).first().margin
        == 1000
    )


def test_scoring_raises_on_missing_feature_even_if_unused_by_trees(table):
    df = table(PAYMENT_SCHEMA, (1, "phone", 1, 1.0)).drop("card1")
    with pytest.raises(ValueError, match="feature card1"):
        build_toy_model().score(df)
    assert build_toy_model().trimmed().score(df).count() == 1


def test_batch_scoring_prunes_unused_feature_columns(spark, tiny_dir):
    model = FraudModel.load(spark, tiny_dir)
    scans = " ".join(
        line
        for line in get_physical_plan(score_batch(spark, tiny_dir)).splitlines()
        if "ReadSchema" in line
    )
    scanned_features = {name for name in model.encoder.layout if f",{name}:" in scans}
    assert scanned_features == model.trees.tested_features


def test_save_overwrites_previous_model_and_round_trips(spark, tiny_dir, tmp_path):
    FraudModel.load(spark, tiny_dir).save(spark, str(tmp_path))
    model = replace(build_toy_model(), settings={"trees": 2})
    model.save(spark, str(tmp_path))
    loaded = FraudModel.load(spark, str(tmp_path))
    assert (loaded.encoder, loaded.trees.nodes, loaded.settings) == (
        model.encoder,
        model.trees.nodes,
        {"trees": 2},
    )


def test_load_raises_on_missing_model(spark, tmp_path):
    with pytest.raises(AnalysisException):
        FraudModel.load(spark, str(tmp_path))


def test_failed_save_preserves_previous_model(spark, tmp_path):
    build_toy_model().save(spark, str(tmp_path))
    with patch.object(
        Ensemble, "save", side_effect=OSError("disk full")
    ), pytest.raises(OSError, match="disk full"):
        build_toy_model().trimmed().save(spark, str(tmp_path))
    assert FraudModel.load(spark, str(tmp_path)).encoder == build_toy_model().encoder


def test_alert_reasons_list_features_with_positive_margin_contribution(table):
    df = table(
        PAYMENT_SCHEMA,
        (1, "tablet", 1, 500.0),
        (2, "phone", 1, 500.0),
        (3, "tablet", 1, 5.0),
    )
    assert_rows_equal(
        alert_reasons(build_toy_model(), df, ["transactionid"]),
        [
            (1, 1, "transactionamt", 1.0),
            (1, 2, "deviceinfo", 0.3),
            (2, 1, "transactionamt", 1.0),
        ],
    )


def test_staged_loss_applies_fraud_weight_and_returns_row_per_tree_even_for_empty_input(
    table,
):
    df = table(
        f"{PAYMENT_SCHEMA}, label double",
        (1, "phone", 1, 500.0, 1.0),
        (2, "phone", 1, 500.0, 0.0),
    )
    losses = [
        (3 * math.log1p(math.exp(-2 * m)) + math.log1p(math.exp(2 * m))) / 4
        for m in (1.0, 0.8)
    ]
    assert_rows_equal(
        loss_by_tree_count(build_toy_model(), df, 3.0),
        [(1, 2, losses[0], 2, 1), (2, 2, losses[1], 2, 1)],
    )
    assert_rows_equal(
        loss_by_tree_count(build_toy_model(), df.limit(0)),
        [(1, 0, None, 0, 0), (2, 0, None, 0, 0)],
    )


def test_refit_handles_single_class_and_preserves_unreached_leaves(table):
    refitted, row_counts = refit_leaves(
        build_toy_model(),
        table(f"{PAYMENT_SCHEMA}, label double", (1, "phone", 1, 500.0, 0.0)),
    )
    assert row_counts == {"0:L": 0, "0:R": 1, "1:L": 1, "1:R": 0}
    leaf_values = [leaf.node_value for leaf in refitted.trees.leaves]
    assert leaf_values == pytest.approx([-1.0, -1.0, -4 / (1 + math.exp(2)), 3.0])
