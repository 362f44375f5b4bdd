"""Tests for each report, using small synthetic inputs and hand-computed expected results."""

import json
import math
from datetime import date, datetime
from itertools import combinations

import numpy as np
import pytest

from riskloom.model.diagnostics import metrics_by_segment
from riskloom.model.serving_skew import compare_with_sources
from riskloom.operators.correlation import compute_correlations
from riskloom.operators.drift import (
    compare_categorical_features,
    compare_score_distributions,
)
from riskloom.operators.history import (
    aggregate_daily_alerts,
    get_first_rows_by_key,
    aggregate_card_risk,
    get_top_daily_alerts,
)
from riskloom.operators.joins import compute_coverage_by_product
from riskloom.operators.validation import find_delivery_mismatches
from riskloom.operators.velocity import compute_card_velocity
from riskloom.plans import messaging, preparation, profiling
from riskloom.plans.streams_sql import QUARANTINE_MESSAGES
from riskloom.runtime import session_settings
from riskloom.sources.manifests import resolve_type
from tests.support import (
    INF,
    NAN,
    assert_rows_equal,
    p_fraud,
    recorded_plans,
    build_toy_model,
)

FIRST, SECOND = date(2024, 4, 1), date(2024, 4, 2)
PAYMENT_SCHEMA = (
    "transactionid bigint, transactionamt double, card1 bigint, deviceinfo string"
)


@pytest.fixture(scope="module")
def history(table):
    scores = [
        (1, 0.25, 1),
        (1, 0.75, 1),
        (2, 0.75, 1),
        (3, None, 1),
        (4, 0.5, 1),
        (5, 1.0, 1),
        (3, 0.625, 2),
    ]
    rows = [
        (
            key,
            score and float(score > 0.5),
            [1 - score, score] if score else [],
            "r1",
            datetime(2024, 4, day, 9),
        )
        for key, score, day in scores
    ]
    columns = "prediction double, probability array<double>, model_tag string, scored_at timestamp_ntz"
    return table(f"transactionid bigint, {columns}", *rows)


def test_daily_alerts_deduplicate_payments_by_highest_score(history):
    expected = [
        (FIRST, "r1", 6, 4, 1, 3, 0.75, 0.75),
        (SECOND, "r1", 1, 1, 0, 1, 1.0, 0.625),
    ]
    assert_rows_equal(aggregate_daily_alerts(history), expected)


def test_top_daily_alerts_sort_by_score_then_key(history):
    assert_rows_equal(
        get_top_daily_alerts(history, 2),
        [(FIRST, 1, 5, 1.0), (FIRST, 2, 1, 0.75), (SECOND, 1, 3, 0.625)],
    )


def test_preview_sorts_failed_rows_last_within_key(history):
    rows = [
        (1, 0.0, 0.25),
        (1, 1.0, 0.75),
        (2, 1.0, 0.75),
        (3, 1.0, 0.625),
        (3, None, None),
    ]
    assert_rows_equal(
        get_first_rows_by_key(history, 5),
        [(row_number, *row) for row_number, row in enumerate(rows, start=1)],
    )


def test_card_risk_deduplicates_payments(history, table):
    rows = [
        (1, 7, 10.0),
        (1, 7, 30.0),
        (2, 7, NAN),
        (4, 7, 99.0),
        (9, 8, 5.0),
        (5, None, 1.0),
    ]
    payments = table("transactionid bigint, card1 bigint, transactionamt double", *rows)
    assert_rows_equal(
        aggregate_card_risk(history, payments),
        [(7, 3, 3, 2, 30.0, 0.75), (8, 1, 0, 0, 0.0, None)],
    )


def test_categorical_drift_is_total_variation_distance(table):
    train, test = (
        table("device string", *zip(devices))
        for devices in (["a", "a", "a", None], ["a", "b"])
    )
    assert_rows_equal(
        compare_categorical_features(train, test), [("device", 2, 2, 0.5)]
    )


def test_score_drift_applies_add_one_smoothing(table):
    drift = compare_score_distributions(
        table("period string, p_fraud double", ("train", 0.05), ("test", 1.0))
    )
    psi = 2 / 11 * math.log(2)
    empty_buckets = [(bucket, 0, 0, 1 / 11, 1 / 11, psi) for bucket in range(1, 9)]
    assert_rows_equal(
        drift,
        [
            (0, 1, 0, 2 / 11, 1 / 11, psi),
            *empty_buckets,
            (9, 0, 1, 1 / 11, 2 / 11, psi),
        ],
    )


def test_reconciliation_classifies_each_mismatch_type(table):
    key_lists = [1, 2, 3, 3, 4, 5, 6], [1, 2, 3, 3, 4], [1, 3, 4, 4, 5]
    mismatches = find_delivery_mismatches(
        *[table("transactionid bigint", *zip(keys)) for keys in key_lists]
    )
    assert_rows_equal(
        mismatches,
        [
            (2, 1, 0, "lost"),
            (3, 4, 1, "short"),
            (4, 1, 2, "repeated"),
            (5, 0, 1, "unknown"),
        ],
    )


def test_identity_coverage_ignores_duplicate_identity_rows(table):
    rows = [
        (1, 1, "A", 10.0),
        (2, 0, "A", NAN),
        (3, None, "A", 5.0),
        (4, None, None, None),
    ]
    transactions = table(
        "transactionid bigint, isfraud int, productcd string, transactionamt double",
        *rows,
    )
    coverage = compute_coverage_by_product(
        transactions, table("transactionid bigint", *zip([1, 1, 2, 3, 9]))
    )
    assert_rows_equal(
        coverage, [("A", True, 3, 1, 0.5, 15.0), ("UNKNOWN", False, 1, 0, None, 0.0)]
    )


def test_model_metrics_are_computed_overall_and_by_segment(table):
    rows = [(500.0, 1.0, "A"), (500.0, 0.0, "B"), (5.0, 0.0, "A"), (5.0, 0.0, "A")]
    payments = table(
        f"{PAYMENT_SCHEMA}, label double, product string",
        *[(1, amount, 1, "phone", *rest) for amount, *rest in rows],
    )
    metrics = metrics_by_segment(build_toy_model(), payments, ["product"])
    assert_rows_equal(
        [row[-5:] for row in metrics.collect()],
        [(4, 1, 1, 1, 0.5), (3, 1, 1, 0, 1.0), (1, 0, 0, 1, None)],
    )


def test_card_velocity_counts_strictly_earlier_payments_within_window_bounds(table):
    rows = [
        (1, 7, -1, 1e15),
        (1, 8, 5, INF),
        (2, 7, 3599, 2.0),
        (3, 7, 3599, NAN),
        (4, 7, 86_400, 0.1),
    ]
    rows += [
        (5, 7, 608_399, None),
        (6, 7, 9_000_000, 1.0),
        (7, None, 9, 1.0),
        (8, 7, None, 1.0),
    ]
    velocity = compute_card_velocity(
        table(
            "transactionid bigint, card1 bigint, transactiondt int, transactionamt double",
            *rows,
        )
    )
    assert_rows_equal(
        velocity.drop("card1", "transactiondt"),
        [
            (1, 1e15, 0, 0, 0, 0.0, None, None),
            (2, 2.0, 1, 1, 1, 1e15, 3600, 1e15),
            (3, None, 1, 1, 1, 1e15, 3600, 1e15),
            (4, 0.1, 0, 2, 3, 2.0, 82_801, (1e15 + 2) / 2),
            (5, None, 0, 0, 3, 0.0, 521_999, (1e15 + 2.1) / 3),
            (6, 1.0, 0, 0, 0, 0.0, 8_391_601, (1e15 + 2.1) / 3),
            *[(key, 1.0, *[None] * 6) for key in (7, 8)],
        ],
    )


def test_event_is_compared_with_closest_source_row(table):
    sources = table(
        PAYMENT_SCHEMA,
        (1, 500.0, 1, "phone"),
        (1, 500.0, 2, "tablet"),
        *[(2, 50.0, 1, "new")] * 2,
    )
    events = [
        (1, None, 1, "phone"),
        (1, None, 1, "phone"),
        (1, 500.0, 3, "UNKNOWN"),
        (2, NAN, 1, "newer"),
        (3,) * 4,
    ]
    events = [
        (0, offset, *event[:3], str(event[3])) for offset, event in enumerate(events)
    ]
    audit = compare_with_sources(
        build_toy_model(),
        table(f"msg_partition int, msg_offset long, {PAYMENT_SCHEMA}", *events),
        sources,
    )
    assert_rows_equal(
        audit.drop("msg_partition"),
        [
            *[
                (offset, 1, 1, "transactionamt", p_fraud(-1.2), p_fraud(0.8), True)
                for offset in (0, 1)
            ],
            (2, 1, 2, "card1,deviceinfo", p_fraud(1.3), p_fraud(0.8), False),
            (3, 2, 0, "", p_fraud(-0.7), p_fraud(-0.7), False),
        ],
    )


def reference_correlations(columns, min_rows=30):
    for a, b in combinations(sorted(columns), 2):
        finite_mask = np.isfinite(columns[a]) & np.isfinite(columns[b])
        x = columns[a][finite_mask]
        y = columns[b][finite_mask]
        if len(x) >= min_rows and np.ptp(x) and np.ptp(y):
            x, y = x - x.mean(), y - y.mean()
            yield a, b, len(x), float(x @ y / math.sqrt((x @ x) * (y @ y)))


def test_correlations_handle_missing_values_large_offsets_and_pairwise_constant_columns(
    spark, table
):
    rng = np.random.default_rng(0)
    base = rng.normal(size=600)
    sparse_mask = np.arange(600) % 5 == 0
    columns = {
        "base": np.where(rng.random(600) < 0.1, INF, base),
        "far": 1e9 - np.round(base + rng.normal(size=600), 2),
        "sparse": np.where(sparse_mask, base + rng.normal(size=600), NAN),
        "flat_in_sparse": np.where(sparse_mask, 0.1, 7 * base),
        "small_in_sparse": np.where(sparse_mask, base, 1e12),
        "flat": np.full(600, 0.3),
        "too_few": np.where(np.arange(600) < 29, base, NAN),
        "empty": np.full(600, NAN),
    }
    df = table(
        ", ".join(f"{name} double" for name in columns),
        *zip(*[values.tolist() for values in columns.values()]),
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        assert_rows_equal(
            compute_correlations(df.repartition(4)), reference_correlations(columns)
        )
    assert compute_correlations(df.limit(0)).isEmpty()


def test_correlated_features_match_pairwise_reference(spark, data_dir, duck):
    joined = (
        duck.sql("FROM train_transaction JOIN train_identity USING (transactionid)")
        .df()
        .select_dtypes("number")
    )
    columns = {
        name: joined[name].to_numpy(float, na_value=NAN)
        for name in set(joined) - {"transactionid", "isfraud"}
    }
    expected = [
        pair
        for pair in reference_correlations(columns)
        if round(abs(pair[3]), 8) > 0.75
    ]
    assert_rows_equal(profiling.correlated_features(spark, data_dir), expected)


def test_narrow_integer_manifest_types_fall_back_to_string():
    assert [resolve_type(name) for name in ("smallint", "tinyint", "LONG")] == [
        "string",
        "string",
        "bigint",
    ]


def test_preparation_side_outputs_round_trip(spark, tmp_path):
    input_dir = str(tmp_path)
    output_dir = tmp_path / "out"
    ids = spark.range(2000).withColumnRenamed("id", "transactionid")
    numeric_exprs = [f"2D AS {name}" for name in ("transactiondt", "card1", "v1")]
    amount_expr = "if(transactionid < 2, double(transactionid + 1), double('NaN')) AS transactionamt"
    transactions = ids.selectExpr(
        "*",
        "int(transactionid = 1) AS isfraud",
        amount_expr,
        *numeric_exprs,
        "double(NULL) AS dist1",
    )
    transactions.write.parquet(f"{input_dir}/train_transaction.parquet")
    identities = ids.selectExpr(
        "*", "4D AS id_02", "string(transactionid) AS deviceinfo", "'x' AS devicetype"
    )
    identities.write.parquet(f"{input_dir}/train_identity.parquet")

    for query in (
        "labelled_rows",
        "drop_sparse_columns",
        "impute_numeric",
        "category_vocabulary",
    ):
        getattr(preparation, query)(spark, input_dir, folder=str(output_dir))
    assert_rows_equal(
        spark.read.parquet(str(output_dir / "positives.parquet")), [(1, 2.0, 1.0)]
    )
    assert json.loads((output_dir / "train_transaction_dropped.json").read_text()) == [
        "dist1"
    ]
    fill_values = dict(
        spark.read.parquet(str(output_dir / "fills.parquet"))
        .select("column_name", "fill_value")
        .collect()
    )
    assert fill_values == {
        "transactionamt": 1.5,
        "transactiondt": 2,
        "card1": 2,
        "v1": 2,
        "dist1": -1,
        "id_02": 4,
    }
    assert json.loads((output_dir / "oversized_columns.json").read_text()) == [
        "deviceinfo"
    ]


def test_messages_are_parsed_once_and_rejects_round_trip(
    spark, data_dir, duck, tmp_path
):
    with recorded_plans(spark) as plans:
        messaging.parse_events(spark, data_dir, str(tmp_path)).collect()
    assert sum("from_json" in plan for plan in plans) == 1
    rejects = spark.read.orc(str(tmp_path / "messages.orc" / "is_event=false"))
    actual = rejects.selectExpr(
        "msg_partition", "msg_offset", "reason", "octet_length(msg_value)"
    )
    assert_rows_equal(actual, duck.sql(QUARANTINE_MESSAGES).fetchall())
