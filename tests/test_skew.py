"""Data skew tests: a hot key with a third of all rows must be split across tasks."""

from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, spark_partition_id

from riskloom.jobs.ingest import merge_feeds
from riskloom.operators import skew
from riskloom.operators.drift import (
    compare_categorical_features,
    compare_numeric_features,
    find_unseen_categories,
)
from riskloom.operators.history import (
    join_scores_with_labels,
    aggregate_card_risk,
    get_top_daily_alerts,
)
from riskloom.operators.joins import attach_identity
from riskloom.runtime import session_settings
from tests.support import assert_rows_equal, get_physical_plan

ROW_COUNT = 90_000


@pytest.fixture(autouse=True)
def as_if_large(spark):
    """Lower Spark's size thresholds so the test tables are treated as large."""
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def transactions(spark):
    key_expr = "if(id % 3 = 0, 7, id) AS transactionid"
    return spark.range(ROW_COUNT, numPartitions=8).selectExpr(
        key_expr, "xxhash64(id) AS card1", "1D AS transactionamt"
    )


@pytest.fixture
def history(spark):
    scored_at = "make_timestamp_ntz(2024, 4, id % 3 + 1, 12, 0, 0) AS scored_at"
    return spark.range(ROW_COUNT).selectExpr(
        "id AS transactionid", "array(0.1D, 0.9D) AS probability", scored_at
    )


def get_executed_plan(df):
    df.collect()
    return get_physical_plan(df)


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_identity_join_salts_hot_key_without_aqe(
    spark, transactions, history, hot_side
):
    left, right = (
        (transactions, history) if hot_side == "left" else (history, transactions)
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined = (
            attach_identity(left, right)
            .withColumn("task", spark_partition_id())
            .collect()
        )
    assert max(Counter(row.task for row in joined).values()) < ROW_COUNT / 6
    assert sorted(row[:-1] for row in joined) == sorted(
        left.join(right, "transactionid").collect()
    )


def test_merge_splits_hot_key_from_single_small_file_without_aqe(spark, tmp_path):
    keys = [7 if i % 3 == 0 else i for i in range(9000)]
    (tmp_path / "t.csv").write_text(
        "\n".join(["transactionid,amount", *[f"{key},1" for key in keys]])
    )
    (tmp_path / "i.csv").write_text(
        "\n".join(["transactionid,device", *[f"{key},x" for key in set(keys)]])
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        merge_feeds(
            spark, *[str(tmp_path / name) for name in ("i.csv", "t.csv", "merged")]
        )
    rows_per_task = [
        len(path.read_text().splitlines()) - 1
        for path in (tmp_path / "merged").glob("*.csv")
    ]
    assert sum(rows_per_task) == len(keys) and max(rows_per_task) < len(keys) / 6


def test_salted_join_emits_each_pair_once_when_both_sides_are_skewed(table):
    left, right = (
        table(
            f"transactionid int, {name} int",
            *[(key, i) for key in (1, 2, 3, None) for i in range(9)],
        )
        for name in ("a", "b")
    )
    sides = [
        left.withColumn(skew.PLACE, col("a")),
        right.withColumn(skew.PLACE, -col("b")),
    ]
    assert_rows_equal(
        skew.salted_join(sides, [{1: 4, 2: 2}, {1: 4}]),
        left.join(right, "transactionid").collect(),
    )


def test_aqe_splits_skewed_join_before_aggregation_on_join_key(transactions, history):
    joined = skew.clear_known_partitioning(transactions.join(history, "transactionid"))
    assert "skew=true" in get_executed_plan(
        joined.groupBy("transactionid").agg(F.max("card1"))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_salts_hot_key_and_handles_null_and_unmatched_keys(
    spark, transactions, history, how
):
    df = transactions.withColumn("transactionid", nullif("transactionid", lit(11)))
    lookup = history.filter("transactionid % 5 <> 0").select(
        "transactionid", "scored_at"
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        result = skew.balanced_lookup(df, lookup, ["transactionid"], ["card1"], how)
        joined = result.withColumn("task", spark_partition_id()).collect()
    assert max(Counter(row.task for row in joined).values()) < ROW_COUNT / 12
    assert Counter(row[:-1] for row in joined) == Counter(
        df.join(lookup, "transactionid", how).collect()
    )


def uses_salted_join(df):
    return any(
        "_salt#" in line
        for line in get_physical_plan(df).splitlines()
        if line.startswith("Left keys")
    )


def test_card_risk_salts_key_shared_by_many_cards(transactions, history):
    card_risk = aggregate_card_risk(history, transactions)
    assert uses_salted_join(card_risk)
    assert Counter(row[1:] for row in card_risk.collect()) == {
        (1, 1, 1, 1.0, 0.9): ROW_COUNT
    }


def test_label_join_salts_payment_with_many_scores(transactions, table):
    scores = transactions.selectExpr(
        "transactionid",
        "string(card1) AS model_tag",
        "array(0.1D, 0.9D) AS probability",
    )
    labelled_scores = join_scores_with_labels(
        scores, table("transactionid long, isfraud int", (7, 0), (7, 1), (7, 1), (8, 0))
    )
    assert uses_salted_join(labelled_scores)
    hot_key_count = ROW_COUNT // 3 + 1
    counts = Counter(
        (row.transactionid, row.label) for row in labelled_scores.collect()
    )
    assert counts == {(7, 0): hot_key_count, (7, 1): hot_key_count, (8, 0): 1}


def test_top_daily_alerts_apply_partial_limit_before_shuffle(history):
    assert (
        "Partial"
        in get_physical_plan(get_top_daily_alerts(history, 20)).partition(
            ") WindowGroupLimit"
        )[2]
    )


@pytest.mark.parametrize("partitions", [2, 32])
def test_detects_only_hot_keys(transactions, history, partitions):
    hot_keys = [
        list(skew.detect_hot_keys(df, partitions))
        for df in (transactions, history, history.limit(0))
    ]
    assert hot_keys == [[7], [], []]


def test_salt_bucket_size_and_count_are_bounded():
    @given(st.lists(st.integers(1, 10**12), max_size=200), st.integers(1, 10_000))
    def check_bounds(counts, partitions):
        threshold = skew.compute_hot_key_threshold(sum(counts), partitions)
        buckets_by_key = skew.allocate_salt_buckets(dict(enumerate(counts)), threshold)
        assert all(
            count / buckets_by_key.get(key, 1) <= threshold
            for key, count in enumerate(counts)
        )
        assert sum(buckets_by_key.values()) <= min(8 * partitions, sum(counts))

    check_bounds()


def test_category_reports_reuse_exchange(transactions, table):
    devices = transactions.selectExpr("string(transactionid) AS device")
    vocabulary = table("column_name string, category string", ("device", "7"))
    for report in (
        find_unseen_categories(devices, vocabulary),
        compare_categorical_features(devices, devices.filter("device <> '7'")),
    ):
        assert "ReusedExchange" in get_executed_plan(report)


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(skew, "_LARGE_JOIN_BYTES", 2**20)
    monkeypatch.setattr(skew, "_TASK_BYTES", 2**17)


@pytest.mark.parametrize("count", [20_000, 60_000])
def test_wide_join_scales_partition_count_with_input_size(spark, small_tasks, count):
    keys = spark.range(count).toDF("transactionid")
    wide_df = keys.withColumns({f"v{i}": lit(None).cast("double") for i in range(40)})
    rows_per_task = Counter(
        attach_identity(wide_df, keys).select(spark_partition_id()).collect()
    )
    assert rows_per_task.total() == count and max(rows_per_task.values()) < 500


def test_large_join_splits_hot_key_and_preserves_drift_results(
    transactions, history, small_tasks
):
    amounts = transactions.selectExpr(
        "transactionid", "double(pmod(card1, 100)) AS amount"
    )
    joined = attach_identity(amounts, history)
    reference = amounts.join(history, "transactionid")
    rows_per_task = Counter(joined.select(spark_partition_id()).collect())
    assert len(rows_per_task) > 32 and max(rows_per_task.values()) < ROW_COUNT / 12
    predicate = "amount > 10"
    assert_rows_equal(
        compare_numeric_features(joined, joined.filter(predicate)),
        compare_numeric_features(reference, reference.filter(predicate)).collect(),
    )


@pytest.mark.parametrize(
    ("device", "join"),
    [
        ("'phone'", "ShuffledHashJoin"),
        ("repeat('x', 500)", "SortMergeJoin"),
        ("array(id)", "SortMergeJoin"),
    ],
)
def test_wide_join_uses_shuffled_hash_join_only_when_build_side_is_known_to_fit(
    spark, small_tasks, device, join
):
    wide_df = spark.range(20_000).selectExpr(
        "id % 9000 AS transactionid", *[f"double(id) AS v{n}" for n in range(40)]
    )
    identities = spark.range(12_000).selectExpr(
        "nullif(id % 10000, 5) AS transactionid", f"{device} AS device"
    )
    joined = attach_identity(wide_df, identities)
    assert join in get_physical_plan(joined)
    select_exprs = "transactionid", "v39", "hash(device)"
    assert_rows_equal(
        joined.selectExpr(*select_exprs),
        wide_df.join(identities, "transactionid").selectExpr(*select_exprs).collect(),
    )
