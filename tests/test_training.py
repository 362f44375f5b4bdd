"""Model training tests. Fitted trees have no SQL reference, so these check counts, invariants and model quality."""

import json
import math
import random
import re
from pathlib import Path

import pytest

from riskloom.jobs.train import train_model
from riskloom.operators.events import extract_events
from riskloom.operators.labels import MissingClassError
from riskloom.plans import streams
from riskloom.plans.dataset import Dataset
from riskloom.plans.dataset_sql import (
    LABELLED_PAYMENTS,
    SCORED,
    key_hash_fraction_sql,
    query,
)
from riskloom.plans.predictions_sql import SCORE_BATCH
from riskloom.plans.preparation_sql import SELECT_FEATURES
from riskloom.plans.streams_sql import SCORE_STREAM_RESTART
from tests.support import INF, NAN, connect_duckdb


@pytest.fixture(scope="module")
def tiny(tiny_dir):
    with connect_duckdb(tiny_dir) as connection:
        yield connection


def labelled(connection, columns, condition):
    select = f"SELECT {columns} FROM (SELECT *, {key_hash_fraction_sql('42')} AS draw FROM scored) WHERE {condition}"
    return connection.sql(query(LABELLED_PAYMENTS, SCORED, select=select)).fetchall()


def get_class_counts(connection, condition):
    return labelled(connection, "count(*), count(*) FILTER (isfraud = 1)", condition)[0]


@pytest.fixture(scope="module")
def inputs(table):
    """Build training tables with 100 payments per week. Small amounts are fraud; the first week has no fraud."""
    rng = random.Random(6)
    amounts = [rng.uniform(30 if key < 100 else 0, 200) for key in range(400)]
    transactions = table(
        "transactionid bigint, isfraud int, transactiondt int, transactionamt double, odd double, card1 bigint",
        *[
            (
                key,
                int(amount < 30),
                key * 6048,
                amount,
                rng.choice([INF, -INF, NAN, None, 1.0]),
                None,
            )
            for key, amount in enumerate(amounts)
        ],
    )
    identities = table(
        "transactionid bigint, deviceinfo string",
        *[(key, f"d{key % 150}") for key in range(400)],
    )
    return transactions, identities


@pytest.mark.parametrize("label", [0, 1])
def test_training_raises_on_missing_class(spark, inputs, tmp_path, label):
    with pytest.raises(MissingClassError, match="needs frauds and normal payments"):
        train_model(
            spark, inputs[0].filter(f"isfraud = {label}"), inputs[1], str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_new_model_streaming_scores_match_batch_scores(spark, tiny_dir, tiny):
    predictions = streams.train_publish_score(spark, tiny_dir).collect()
    assert sorted(row.transactionid for row in predictions) == sorted(
        row[0] for row in tiny.sql(SCORE_BATCH).fetchall()
    )
    assert all(
        row.p_fraud == row.p_batch and row.prediction == (row.p_fraud > 0.5)
        for row in predictions
    )


def test_model_swap_scores_each_event_once_with_active_model(spark, tiny_dir, tiny):
    predictions = sorted(streams.stream_model_swap(spark, tiny_dir).collect())
    events = sorted(tiny.sql(SCORE_STREAM_RESTART).fetchall())
    assert [row[:4] for row in predictions] == [
        (*event[:3], "saved" if event[3] == 1 else "new") for event in events
    ]
    score_matches = [
        math.isclose(row.p_fraud, event[5]) for row, event in zip(predictions, events)
    ]
    assert score_matches == [row.model_tag == "saved" for row in predictions]


def test_model_trained_on_enough_frauds_meets_pr_auc_and_alert_rate_bounds(
    spark, data_root, tmp_path
):
    dataset = Dataset(spark, str(data_root / "sf0.1"))
    run = train_model(spark, *dataset.training_paths(), str(tmp_path))
    holdout_counts, train_counts = run.report["class_balance"]
    assert train_counts["frauds"] >= 150
    assert (
        run.report["held_out_pr_auc"]
        >= 2 * holdout_counts["frauds"] / holdout_counts["total_rows"]
    )
    for payments in (
        dataset.joined("test"),
        extract_events(dataset.messages(), run.model.input_layout),
    ):
        assert (
            0.02
            <= run.model.score(payments).selectExpr("avg(prediction)").first()[0]
            <= 0.6
        )
