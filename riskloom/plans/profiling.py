"""Queries that profile and validate the raw inputs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit

from riskloom.operators.categories import MAX_CATEGORIES
from riskloom.operators.columnwise import union_all
from riskloom.operators.correlation import MIN_SHARED_ROWS, compute_correlations
from riskloom.operators.joins import compute_coverage_by_product, compute_join_shape
from riskloom.operators.profiling import (
    estimate_cardinality,
    estimate_quantiles,
    profile_columns,
)
from riskloom.operators.validation import find_key_violations
from riskloom.plans.dataset import PERIODS, RAW_INPUTS, TRAINING_INPUTS, Dataset


def _union_table_reports(
    data: Dataset,
    table_names: Sequence[str],
    report_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    return union_all(
        report_fn(data.table(name)).withColumn("table_name", lit(name))
        for name in table_names
    )


def _with_period_prefix(report_df: DataFrame, period: str) -> DataFrame:
    return report_df.withColumn("table_name", concat(lit(f"{period}_"), "table_name"))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and column counts for the four raw inputs and each period's joined table."""
    data = Dataset(spark, data_dir)
    return union_all(
        _with_period_prefix(compute_join_shape(*data.inputs(period)), period)
        for period in PERIODS
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data type and null and NaN statistics for every raw input column."""
    profile_df = _union_table_reports(
        Dataset(spark, data_dir), RAW_INPUTS, profile_columns
    )
    metric_columns = "row_count", "null_count", "null_share", "nan_count"
    return profile_df.select("table_name", "column_name", "data_type", *metric_columns)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each training column's cardinality to detect constants and categoricals over the tree bin limit."""
    cardinality_df = _union_table_reports(
        Dataset(spark, data_dir), TRAINING_INPUTS, estimate_cardinality
    )
    over_bin_limit = (col("data_type") == "string") & (
        col("distinct_estimate") > MAX_CATEGORIES
    )
    return cardinality_df.select(
        "table_name",
        "column_name",
        "value_count",
        "distinct_estimate",
        over_bin_limit.alias("over_bin_limit"),
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the numeric transaction features to reveal skew that distorts mean imputation."""
    quantiles_df = estimate_quantiles(
        Dataset(spark, data_dir).table("train_transaction")
    )
    return quantiles_df.select(
        "column_name", "percent", "value_count", "quantile_value"
    )


def validate_training_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payments with key or label violations that would silently distort the join and model training."""
    return _with_period_prefix(
        find_key_violations(*Dataset(spark, data_dir).inputs("train")), "train"
    )


def identity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment counts, fraud counts and amounts for the rows kept and dropped by the identity inner join."""
    return compute_coverage_by_product(*Dataset(spark, data_dir).inputs("train"))


def correlated_features(
    spark: SparkSession,
    data_dir: str,
    threshold: float = 0.75,
    min_shared_rows: int = MIN_SHARED_ROWS,
) -> DataFrame:
    """Return numeric feature pairs whose absolute correlation in the joined training data exceeds ``threshold``."""
    correlations_df = compute_correlations(
        Dataset(spark, data_dir).joined("train"), min_shared_rows
    )
    return correlations_df.filter(F.round(F.abs("correlation"), 8) > threshold)
