"""Tests for column statistics, sparse column pruning, input validation and schema handling."""

import json
from bisect import bisect_left, bisect_right

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riskloom.operators.conforming import (
    conform,
    count_cast_losses,
    compute_integer_checksums,
)
from riskloom.operators.drift import compare_numeric_features
from riskloom.operators.joins import compute_join_shape
from riskloom.operators.profiling import (
    estimate_cardinality,
    estimate_quantiles,
    profile_columns,
)
from riskloom.operators.pruning import find_sparse_columns
from riskloom.operators.validation import find_key_violations
from riskloom.plans.profiling import approx_column_cardinality, approx_feature_quantiles
from riskloom.schema import FEED_SCHEMAS
from riskloom.sources.footers import stored_null_counts
from riskloom.sources.manifests import read_manifest, resolve_type, write_manifests
from tests.support import INF, NAN, assert_rows_equal


def load_sorted_column_values(data_dir, table_name):
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return {
        name: sorted(v for v in values if v is not None and v == v)
        for name, values in columns.items()
    }


def test_declared_feed_schemas_match_table_schemas(spark, tiny_dir):
    for feed, schema in FEED_SCHEMAS.items():
        assert spark.read.parquet(f"{tiny_dir}/train_{feed}.parquet").dtypes == list(
            schema.items()
        )


def test_nan_and_empty_string_are_not_counted_as_null(table):
    profile_df = profile_columns(
        table(
            "`a.b` double, `c``d` string",
            (1.0, ""),
            (NAN, "NaN"),
            (None, None),
            (INF, "x"),
        )
    )
    assert_rows_equal(
        profile_df,
        [(0, "a.b", "double", 4, 1, 1, 0.25), (1, "c`d", "string", 4, 1, 0, 0.25)],
    )


def test_profiling_empty_table_returns_row_per_column(table):
    empty_df = table("a double")
    assert_rows_equal(profile_columns(empty_df), [(0, "a", "double", 0, 0, 0, None)])
    assert_rows_equal(estimate_cardinality(empty_df), [(0, "a", "double", 0, 0)])
    assert_rows_equal(estimate_quantiles(empty_df, [50]), [("a", 0, 50, None)])
    assert find_sparse_columns(profile_columns(empty_df)) == []


def test_sparse_columns_strictly_exceed_null_threshold_and_exclude_key_and_label(table):
    schema = "transactionid int, isfraud int, at_limit int, over int, all_nan double"
    df = table(
        schema,
        (1, None, 1, 1, NAN),
        (None, None, 1, None, NAN),
        *[(None, None, None, None, NAN)] * 18,
    )
    assert find_sparse_columns(profile_columns(df)) == ["over"]
    assert find_sparse_columns(profile_columns(df), 0.5) == ["at_limit", "over"]


@pytest.mark.parametrize("statistics", [True, False])
def test_stored_null_counts_are_exact_with_or_without_footer_statistics(
    spark, tmp_path, caplog, statistics
):
    columns = {
        "a": [1.0, NAN, None, None],
        "b": ["x" * 10_000, None, "", "y"],
        "c": pa.nulls(4, pa.int32()),
    }
    for name in ("one", "two"):
        pq.write_table(
            pa.table(columns),
            tmp_path / f"{name}.parquet",
            row_group_size=3,
            write_statistics=statistics,
        )
    assert_rows_equal(
        stored_null_counts(spark, str(tmp_path)),
        [(0, "a", 8, 4), (1, "b", 8, 2), (2, "c", 8, 8)],
    )
    assert ("scanning" in caplog.text) is not statistics


def test_join_shape_is_computed_without_materializing_join(spark):
    skewed_df = spark.range(1_000_000).selectExpr("1 AS transactionid", "id")
    expected = [
        ("transaction", 10**6, 2),
        ("identity", 10**6, 2),
        ("joined", 10**12, 3),
    ]
    assert_rows_equal(compute_join_shape(skewed_df, skewed_df), expected)


def test_rows_differing_only_in_null_position_are_conflicting(table):
    transactions_df = table(
        "transactionid bigint, isfraud int, a double, b double",
        *[(1, 0, NAN, None)] * 2,
        *[(2, 0, 1.0, None), (2, 0, None, 1.0)],
        *[(3, None, 1.0, 1.0), (3, 1, 1.0, 1.0), (4, 2, 1.0, 1.0), (5, 1, 1.0, 1.0)],
    )
    identities_df = table(
        "transactionid bigint, device string", (1, "a"), (6, "a"), (6, "A")
    )
    assert_rows_equal(
        find_key_violations(transactions_df, identities_df),
        [
            ("transaction", 1, "repeated", 2),
            ("transaction", 2, "conflicting", 2),
            ("transaction", 3, "conflicting", 2),
            ("transaction", 3, "bad_label", 2),
            ("transaction", 4, "bad_label", 1),
            ("identity", 6, "conflicting", 2),
            ("identity", 6, "no_transaction", 2),
        ],
    )


def test_mean_shift_is_null_for_constant_or_empty_feature(table):
    schema = "varied int, constant double, empty double"
    train_df = table(schema, (1, 0.1, NAN), (3, 0.1, None), (None, 0.1, None))
    test_df = table(schema, (5, 0.2, 1.0))
    assert_rows_equal(
        compare_numeric_features(train_df, test_df),
        [
            ("varied", 1 / 3, 0.0, 2.0, 5.0, 3.0),
            ("constant", 0.0, 0.0, 0.1, 0.2, None),
            ("empty", 1.0, 0.0, None, 1.0, None),
        ],
    )


def test_cardinality_estimates_are_close_to_exact_counts(spark, data_dir):
    columns = {
        name: load_sorted_column_values(data_dir, name)
        for name in ("train_transaction", "train_identity")
    }
    estimates = approx_column_cardinality(spark, data_dir).collect()
    assert len(estimates) == sum(map(len, columns.values()))
    for row in estimates:
        values = columns[row.table_name][row.column_name]
        assert row.value_count == len(values)
        assert row.distinct_estimate == pytest.approx(len(set(values)), rel=0.1)
        assert not row.over_bin_limit


def test_quantile_estimates_are_observed_values_within_rank_tolerance(spark, data_dir):
    columns = load_sorted_column_values(data_dir, "train_transaction")
    quantiles = approx_feature_quantiles(spark, data_dir).collect()
    assert len(quantiles) == 378 * 5
    for row in quantiles:
        values = columns[row.column_name]
        min_rank = bisect_left(values, row.quantile_value) + 1
        max_rank = bisect_right(values, row.quantile_value)
        tolerance = 0.005 * len(values) + 1
        assert row.value_count == len(values)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= len(values) * row.percent / 100
            <= max_rank + tolerance
        )


def test_sketches_stay_accurate_when_merged_across_partitions(spark):
    df = spark.range(500_000, numPartitions=24).selectExpr(
        "id AS a", "double(NULL) AS b"
    )
    estimates = dict(
        estimate_cardinality(df).select("column_name", "distinct_estimate").collect()
    )
    assert estimates == {"a": pytest.approx(500_000, rel=0.1), "b": 0}
    for row in estimate_quantiles(df).collect():
        assert row.quantile_value == (
            pytest.approx(5000 * row.percent, abs=2500)
            if row.column_name == "a"
            else None
        )


def test_conform_returns_null_for_failed_casts(table):
    df = table(
        "a double, b string, c double, d double, surplus int",
        *[
            (-1.9, " T ", 1e300, 2.0**63, 1),
            (NAN, "No", NAN, -(2.0**63), 1),
            (3e9, "M0", INF, 0.5, 1),
        ],
    )
    conformed_df = conform(
        df,
        {
            "b": "boolean",
            "a": "int",
            "c": "float",
            "d": "bigint",
            "absent": "timestamp",
        },
    )
    assert conformed_df.columns == ["b", "a", "c", "d", "absent"]
    expected = [
        (True, -1, None, None, None),
        (False, None, NAN, -(2**63), None),
        (None, None, INF, 0, None),
    ]
    assert_rows_equal(conformed_df, expected)
    assert_rows_equal(
        count_cast_losses(profile_columns(df), profile_columns(conformed_df)),
        [("b", 2, 1), ("a", 1, 2), ("c", 2, 1), ("d", 2, 1), ("absent", 0, 0)],
    )
    assert_rows_equal(
        compute_integer_checksums(conformed_df), [("a", -1.0), ("d", -(2.0**63))]
    )
    assert_rows_equal(compute_integer_checksums(conformed_df.select("b")), [])


def test_resolve_type_is_case_insensitive_and_defaults_to_string():
    expected = {
        "Integer": "int",
        "LONG": "bigint",
        "bigint": "bigint",
        "category": "string",
    }
    assert {name: resolve_type(name) for name in expected} == expected


def test_manifests_are_sorted_and_include_event_and_prediction_schemas(spark, tmp_path):
    write_manifests(
        spark,
        {"transactionid": "int", "isfraud": "int", "c2": "bigint", "c10": "string"},
        str(tmp_path),
    )
    manifests = {
        path.stem: json.loads(path.read_text()) for path in tmp_path.glob("*.json")
    }
    assert (
        tmp_path / "final_columns.csv"
    ).read_text() == "column_name,data_type\nc10,double\nc2,double\n"
    assert manifests["event_raw_names"] == ["c10", "c2", "isfraud", "transactionid"]
    assert (
        list(read_manifest(spark, str(tmp_path), "event_raw"))
        == manifests["event_raw_names"]
    )
    assert manifests["event_schema"] == {
        "transactionid": "bigint",
        "c10": "string",
        "c2": "bigint",
    }
    assert list(manifests["prediction_table"]) == [
        "transactionid",
        "prediction",
        "probability",
        "c10",
        "c2",
    ]
