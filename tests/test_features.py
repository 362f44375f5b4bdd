"""Tests for imputation, categorical encoding, feature vectors, labels and train/test splits."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col
from riskloom.model.encoder import Encoder
from riskloom.operators.categories import (
    TooManyCategoriesError,
    collect_vocabularies,
    count_categories,
    rank_categories,
    with_category_codes,
)
from riskloom.operators.imputation import (
    collect_fill_values,
    impute_numeric_columns,
    impute_string_columns,
    compute_mean_fill_values,
)
from riskloom.operators.labels import (
    ClassCounts,
    MissingClassError,
    count_classes,
    labelled,
)
from riskloom.operators.sampling import sample, with_split
from riskloom.operators.vectors import get_slot_names, with_feature_vector
from riskloom.sources.tables import read_table
from tests.support import INF, NAN, assert_rows_equal


def test_mean_imputation_truncates_for_integers_and_defaults_to_minus_one(table):
    df = table(
        "transactionid int, isfraud int, up int, down bigint, real double, empty double, endless double",
        (1, None, 1, -1, 1.0, NAN, INF),
        (2, 1, 2, -2, NAN, None, 1.0),
        (None, 0, None, None, 2.0, None, None),
    )
    fill_values = collect_fill_values(compute_mean_fill_values(df))
    assert fill_values == {
        "up": 1.0,
        "down": -1.0,
        "real": 1.5,
        "empty": -1.0,
        "endless": INF,
    }
    imputed_df = impute_numeric_columns(df, fill_values)
    assert imputed_df.dtypes == [*df.dtypes, ("replaced_fields", "int")]
    assert_rows_equal(
        imputed_df,
        [
            (1, None, 1, -1, 1.0, -1.0, INF, 1),
            (2, 1, 2, -2, 1.5, -1.0, 1.0, 2),
            (None, 0, 1, -1, 2.0, -1.0, INF, 4),
        ],
    )


def test_fill_value_for_constant_column_is_exact(table):
    assert collect_fill_values(
        compute_mean_fill_values(table("a double", *[(0.1,)] * 3))
    ) == {"a": 0.1}


def test_string_imputation_replaces_only_nulls(table):
    imputed_df = impute_string_columns(
        table("a string, b string, c int", (None, "", None), (" ", "NaN", 1))
    )
    assert_rows_equal(imputed_df, [("UNKNOWN", "", None, 1), (" ", "NaN", 1, 0)])


def test_categories_are_ranked_by_frequency_then_code_point_with_unseen_last(table):
    values = ["z", "z", "\U0001f4b3", "\uff21", "a", "B", "", "${env:HOME}'\\", None]
    counts_df = count_categories(
        table("a string, empty string", *[(value, None) for value in values])
    )
    ranked = ["z", "", "${env:HOME}'\\", "B", "a", "\uff21", "\U0001f4b3"]
    assert collect_vocabularies(counts_df, ["a", "empty"]) == {"a": ranked, "empty": []}
    assert_rows_equal(
        rank_categories(counts_df).select("code", "category"), enumerate(ranked)
    )

    test_df = table("id int, a string", *enumerate([*ranked, "Z", None])).withColumn(
        "empty", col("a")
    )
    encoded_df = with_category_codes(test_df, counts_df, ["a", "empty"])
    assert_rows_equal(
        encoded_df, [(row_id, float(min(row_id, 7)), 0.0) for row_id in range(9)]
    )


def test_join_fallback_for_large_vocabularies_produces_same_codes(table):
    rng = random.Random(1)
    schema = "a string, id int, b string, small string"

    def generate_row(row_id):
        return (
            rng.choice(["hot", None, str(rng.randrange(300))]),
            row_id,
            str(rng.randrange(40)),
            rng.choice("xy"),
        )

    train_rows = [generate_row(i) for i in range(600)]
    test_rows = [generate_row(i) for i in range(600)]

    def encode(column_index, value):
        counts = Counter(
            row[column_index] for row in train_rows if row[column_index] is not None
        )
        ranked = sorted(counts, key=lambda category: (-counts[category], category))
        return float(ranked.index(value) if value in counts else len(ranked))

    counts_df = count_categories(table(schema, *train_rows))
    encoded_df = with_category_codes(
        table(schema, *test_rows), counts_df, ["a", "b", "small"], inline_limit=5
    )
    assert encoded_df.dtypes == [
        ("a", "double"),
        ("id", "int"),
        ("b", "double"),
        ("small", "double"),
    ]
    assert_rows_equal(
        encoded_df,
        [
            (encode(0, a), row_id, encode(2, b), encode(3, small))
            for a, row_id, b, small in test_rows
        ],
    )


def test_encoder_raises_error_naming_high_cardinality_feature(spark):
    df = spark.range(2000).selectExpr(
        "string(least(id, 1998)) AS just_fits", "string(id) AS too_varied"
    )
    assert len(Encoder.fit(df.select("just_fits")).features[0].categories) == 1999
    with pytest.raises(TooManyCategoriesError, match="feature too_varied"):
        Encoder.fit(df)


def test_feature_vector_names_slots_and_keeps_or_skips_incomplete_rows(table):
    df = table("a int, `b.c` double", (0, 1.0), (2, NAN), (None, 3.0))
    assembled_df = with_feature_vector(df, ["b.c", "a"])
    assert get_slot_names(assembled_df) == ["b.c", "a"]
    assert_rows_equal(
        assembled_df.select("features"), [([1.0, 0.0],), ([NAN, 2.0],), ([3.0, NAN],)]
    )
    assert_rows_equal(
        with_feature_vector(df, ["b.c", "a"], "skip").select("features"),
        [([1.0, 0.0],)],
    )


def test_only_zero_and_one_are_valid_labels(table):
    labelled_df = labelled(
        table("isfraud int", (0,), (0,), (0,), (1,), (2,), (-1,), (None,))
    )
    counts = count_classes(labelled_df)
    assert (counts, counts.fraud_weight) == ((4, 1), 3.0)


def test_fraud_weight_raises_without_fraud_rows():
    with pytest.raises(MissingClassError, match="none of the 5 training rows"):
        assert ClassCounts(rows=5, frauds=0).fraud_weight


def test_splits_and_samples_are_deterministic_by_key(spark):
    def hash_key(salt, key):
        return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16) / 2**32

    keys = range(-200, 200)
    df = spark.range(keys.start, keys.stop).toDF("transactionid").repartition(5)
    assert_rows_equal(
        with_split(df, 0.3, "s"),
        [(key, "train" if hash_key("s", key) < 0.3 else "test") for key in keys],
    )
    assert_rows_equal(
        sample(df, 0.1), [(key,) for key in keys if hash_key("sample", key) < 0.1]
    )
    assert sample(df, 1.0).count() == len(keys)
    assert_rows_equal(
        sample(df.toDF("a"), 0.1, key=None),
        [(a,) for a in keys if hash_key("sample", f'{{"a":{a}}}') < 0.1],
    )
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample(df, 20)
