"""Impute missing values in numeric and string columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from riskloom.functions.missing import fill_string_sql, nan_as_null_sql
from riskloom.functions.sql import count_true_sql, double_literal_sql, quote
from riskloom.operators.profiling import summarize_numeric_features
from riskloom.schema import INTEGER_TYPES, categorical_features

EMPTY_COLUMN_FILL = -1.0


def compute_mean_fill_values(df: DataFrame) -> DataFrame:
    """Compute each numeric feature's ``mean_value`` and the ``fill_value`` derived from it.

    Integer columns use the mean truncated toward zero, and columns with no values use -1.
    """
    mean = col("mean")
    fill_value = when(col("data_type").isin(*INTEGER_TYPES), mean - mean % 1).otherwise(
        mean
    )
    return summarize_numeric_features(df).select(
        "column_name",
        "value_count",
        mean.alias("mean_value"),
        coalesce(fill_value, lit(EMPTY_COLUMN_FILL)).alias("fill_value"),
    )


def collect_fill_values(fill_values_df: DataFrame) -> dict[str, float]:
    """Collect the output of :func:`compute_mean_fill_values`, which has one row per column, into a dict."""
    return dict(fill_values_df.select("column_name", "fill_value").collect())


def _replace_columns(df: DataFrame, fill_exprs: Mapping[str, str]) -> DataFrame:
    schema = dict(df.dtypes)
    replaced_count_sql = count_true_sql(
        f"{nan_as_null_sql(name, schema[name])} IS NULL" for name in fill_exprs
    )
    select_exprs = [
        f"{fill_exprs[name]} AS {quote(name)}" if name in fill_exprs else quote(name)
        for name in schema
    ]
    return df.selectExpr(*select_exprs, f"{replaced_count_sql} AS replaced_fields")


def impute_numeric_columns(
    df: DataFrame, fill_values: Mapping[str, float]
) -> DataFrame:
    """Replace null and NaN with each column's fill value, preserving its type, and count ``replaced_fields``."""
    fill_exprs = {
        name: f"coalesce({nan_as_null_sql(name, data_type)}, CAST({double_literal_sql(fill_values[name])} AS {data_type}))"
        for name, data_type in df.dtypes
        if name in fill_values
    }
    return _replace_columns(df, fill_exprs)


def impute_string_columns(df: DataFrame) -> DataFrame:
    """Replace null strings with ``UNKNOWN`` and count ``replaced_fields``."""
    return _replace_columns(
        df,
        {name: fill_string_sql(name) for name in categorical_features(dict(df.dtypes))},
    )
