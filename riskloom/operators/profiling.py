"""Column-level profiling statistics."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count_if,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnan,
    isnull,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    nanvl,
    sqrt,
    stddev_pop,
    try_divide,
    when,
    zeroifnull,
)

from riskloom.functions.missing import nan_as_null_sql, null_indicator_sql
from riskloom.functions.sql import quote
from riskloom.operators.columnwise import (
    cells,
    compute_partial_sketches,
    aggregate_per_column,
)
from riskloom.schema import FLOAT_TYPES, SchemaDict, numeric_features
from riskloom.shipping import Batches
from riskloom.sources.columnar import find_stored_columns

# Sketch sizes: about 1.6% error for distinct counts and at most about 0.15% rank error for quantiles.
_HLL_LOG_BUCKETS = 12
_KLL_SIZE = 2000

_MOMENTS_SCHEMA = "column_no long, rows long, present long, total double, squares double, low double, high double"


def profile_columns(rows: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``null_count``, ``nan_count`` and ``null_share`` for each column.

    NaN and empty strings do not count as null.
    """
    schema = dict(rows.dtypes)
    value_exprs = [
        quote(name) if schema[name] in FLOAT_TYPES else null_indicator_sql(name)
        for name in schema
    ]
    counts = {
        "row_count": F.count("*"),
        "null_count": count_if(isnull("value")),
        "nan_count": count_if(isnan("value")),
    }
    profile = aggregate_per_column(
        cells(rows, value_exprs, "double"),
        schema,
        *[count.alias(name) for name, count in counts.items()],
    )
    return profile.fillna(0, list(counts)).withColumn(
        "null_share", try_divide("null_count", "row_count")
    )


def _compute_moments(column: pa.Array) -> dict[str, float]:
    """Compute a column's counts, sum, min, max and sum of squared deviations from the mean."""
    values = column.drop_null().to_numpy().astype(float, copy=False)
    values = values[~np.isnan(values)]
    with np.errstate(all="ignore"):
        total = values.sum()
        sum_sq_dev = np.square(values - total / len(values)).sum()
    min_value = values.min(initial=np.inf)
    max_value = values.max(initial=-np.inf)
    return {
        "rows": len(column),
        "present": len(values),
        "total": total,
        "squares": sum_sq_dev,
        "low": min_value,
        "high": max_value,
    }


def _compute_partial_moments(batches: Batches) -> Batches:
    for batch in batches:
        yield pa.RecordBatch.from_pylist(
            [
                {"column_no": i, **_compute_moments(column)}
                for i, column in enumerate(batch.columns)
            ]
        )


def _merge_moments(partial_moments: DataFrame, schema: SchemaDict) -> DataFrame:
    column_window = Window.partitionBy("column_no")
    value_count = F.sum("present")
    mean_delta = try_divide("total", "present") - try_divide(
        F.sum("total").over(column_window), value_count.over(column_window)
    )
    is_constant = F.min("low") == F.max("high")
    return aggregate_per_column(
        partial_moments.withColumn(
            "squares", col("squares") + col("present") * mean_delta * mean_delta
        ),
        schema,
        F.sum("rows").alias("row_count"),
        value_count.alias("value_count"),
        when(is_constant, F.min("low"))
        .otherwise(try_divide(F.sum("total"), value_count))
        .alias("mean"),
        when(is_constant, 0.0)
        .otherwise(sqrt(try_divide(F.sum("squares"), value_count)))
        .alias("stddev"),
    )


def summarize_numeric_features(rows: DataFrame) -> DataFrame:
    """Compute ``row_count``, ``value_count``, ``mean`` and population ``stddev`` for each numeric feature.

    Null and NaN are treated as missing. For a constant column, the mean is exactly its value and the
    standard deviation is exactly 0, so floating-point error cannot introduce spurious variance.
    """
    schema = numeric_features(dict(rows.dtypes))
    if stored_columns := find_stored_columns(rows, schema):
        return _merge_moments(
            stored_columns.map_batches(_compute_partial_moments, _MOMENTS_SCHEMA),
            schema,
        )
    unpivoted_df = cells(
        rows, [f"CAST({quote(name)} AS DOUBLE)" for name in schema], "double"
    )
    is_constant = F.min("value") == F.max("value")
    summary = aggregate_per_column(
        unpivoted_df.withColumn("value", nanvl("value", lit(None))),
        schema,
        F.count("*").alias("row_count"),
        F.count("value").alias("value_count"),
        when(is_constant, F.min("value")).otherwise(avg("value")).alias("mean"),
        when(is_constant, 0.0).otherwise(stddev_pop("value")).alias("stddev"),
    )
    return summary.fillna(0, ["row_count", "value_count"])


def estimate_cardinality(rows: DataFrame) -> DataFrame:
    """Compute each column's exact ``value_count`` and HyperLogLog ``distinct_estimate``, excluding null and NaN."""
    schema = dict(rows.dtypes)
    hash_exprs = [
        f"if({nan_as_null_sql(name, schema[name])} IS NULL, NULL, xxhash64({quote(name)}))"
        for name in schema
    ]
    partial_sketches = compute_partial_sketches(
        rows,
        hash_exprs,
        values_seen="count({})",
        sketch=f"hll_sketch_agg({{}}, {_HLL_LOG_BUCKETS})",
    )
    return aggregate_per_column(
        partial_sketches,
        schema,
        F.sum("values_seen").alias("value_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
    ).fillna(0)


def estimate_quantiles(
    rows: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate a ``quantile_value`` per numeric feature and ``percent``, using one KLL sketch per column."""
    schema = numeric_features(dict(rows.dtypes))
    value_exprs = [
        f"CAST({nan_as_null_sql(*field)} AS DOUBLE)" for field in schema.items()
    ]
    partial_sketches = compute_partial_sketches(
        rows, value_exprs, sketch=f"kll_sketch_agg_double({{}}, {_KLL_SIZE})"
    )
    merged_sketches = aggregate_per_column(
        partial_sketches,
        schema,
        kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )

    value_count = zeroifnull(kll_sketch_get_n_double("sketch"))
    quantiles = kll_sketch_get_quantile_double(
        "sketch", lit([percentile / 100 for percentile in percentiles])
    )
    quantile_pairs = arrays_zip(
        lit(list(percentiles)), when(value_count > 0, quantiles).otherwise(array())
    )
    return merged_sketches.select(
        "column_name",
        value_count.alias("value_count"),
        inline(quantile_pairs).alias("percent", "quantile_value"),
    )
