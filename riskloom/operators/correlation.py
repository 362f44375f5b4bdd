"""Pairwise Pearson correlations for hundreds of columns, using the rows where both values are finite.

Four hundred columns yield 80,000 pairs, far too many for one aggregate each. Each task computes the
moments of all pairs with a few matrix products per batch and shuffles one row per pair.
"""

from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from riskloom.functions.sql import collection_literal_sql, to_ddl, quote
from riskloom.schema import numeric_features
from riskloom.shipping import Batches, map_batches

MIN_SHARED_ROWS = 30

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
_MIN_CENTRED_RATIO = 1e-4

_MOMENT_COLUMNS = ("n", "anchor_a", "anchor_b", "shift_a", "shift_b", "aa", "bb", "ab")
_PAIR_SCHEMA = {"a": "bigint", "b": "bigint"} | dict.fromkeys(_MOMENT_COLUMNS, "double")


class _Moments(NamedTuple):
    """Pairwise moments, where entry ``[a, b]`` covers the rows in which columns a and b are both finite.

    Holds the row count, a's mean and centred sum of squares, and the centred sum of cross products.
    The mean is stored as an anchor (one of a's values) plus a shift to preserve precision at large offsets.
    """

    rows: np.ndarray
    anchors: np.ndarray
    shifts: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _compute_moments(values: np.ndarray) -> _Moments:
    """Compute pairwise moments from a matrix of shape ``(n_columns, n_rows)``.

    The sum of squares is exactly zero for a column that is constant over a pair's shared rows.
    """
    is_finite = np.isfinite(values)
    weights = is_finite.astype(float)
    sorted_values = np.sort(np.where(is_finite, values, np.nan), axis=1)
    medians = np.nan_to_num(
        np.take_along_axis(
            sorted_values, is_finite.sum(axis=1, keepdims=True) // 2, axis=1
        )
    )
    centred = np.where(is_finite, values, medians) - medians

    row_counts = weights @ weights.T
    sums = centred @ weights.T
    raw_squares = np.square(centred) @ weights.T
    anchors = np.repeat(medians, len(values), axis=1)
    shifts = sums / np.maximum(row_counts, 1)
    squares = raw_squares - sums * shifts
    products = centred @ centred.T - sums * shifts.T

    # If a pair's shared values are far from the column median, re-anchor on a shared row to preserve precision.
    is_unstable = squares < _MIN_CENTRED_RATIO * raw_squares
    for column in np.flatnonzero(is_unstable.any(axis=1)):
        other_cols = np.flatnonzero(is_unstable[column])
        shared_mask = is_finite[column] & is_finite[other_cols]
        shared_counts = row_counts[column, other_cols]
        anchor_idx = shared_mask.argmax(axis=1)
        deltas_a = np.where(
            shared_mask, values[column] - values[column, anchor_idx, None], 0
        )
        deltas_b = np.where(
            shared_mask, values[other_cols] - values[other_cols, anchor_idx, None], 0
        )
        shift = deltas_a.sum(axis=1) / shared_counts
        anchors[column, other_cols], shifts[column, other_cols] = (
            values[column, anchor_idx],
            shift,
        )
        squares[column, other_cols] = np.square(deltas_a).sum(
            axis=1
        ) - shared_counts * np.square(shift)
        products[column, other_cols] = products[other_cols, column] = (
            deltas_a * deltas_b
        ).sum(axis=1) - shift * deltas_b.sum(axis=1)
    return _Moments(row_counts, anchors, shifts, squares, products)


def _merge_moments(first: _Moments, second: _Moments) -> _Moments:
    row_counts = first.rows + second.rows
    mean_deltas = (second.anchors - first.anchors) + (second.shifts - first.shifts)
    weight = second.rows / np.maximum(row_counts, 1)
    return _Moments(
        row_counts,
        np.where(first.rows > 0, first.anchors, second.anchors),
        np.where(first.rows > 0, first.shifts + mean_deltas * weight, second.shifts),
        first.squares + second.squares + first.rows * weight * np.square(mean_deltas),
        first.products
        + second.products
        + first.rows * weight * mean_deltas * mean_deltas.T,
    )


def _compute_pair_moments(batches: Batches) -> Batches:
    batch_moments = (
        _compute_moments(np.array([column.to_numpy(False) for column in batch]))
        for batch in batches
        if len(batch)
    )
    if (first := next(batch_moments, None)) is None:
        return
    row_counts, anchors, shifts, squares, products = reduce(
        _merge_moments, batch_moments, first
    )
    a, b = np.nonzero(np.triu(row_counts, 1))
    column_moments = [
        matrix[side]
        for matrix in (anchors, shifts, squares)
        for side in ((a, b), (b, a))
    ]
    yield pa.record_batch(
        [a, b, row_counts[a, b], *column_moments, products[a, b]], list(_PAIR_SCHEMA)
    )


def compute_correlations(
    df: DataFrame, min_shared_rows: int = MIN_SHARED_ROWS
) -> DataFrame:
    """Return ``column_a``, ``column_b``, ``shared_rows`` and ``correlation`` for each pair of numeric features.

    The columns within a pair are in name order. A pair is omitted if it has fewer than
    ``min_shared_rows`` shared rows or if either column is constant over those rows.
    """
    feature_names = sorted(numeric_features(dict(df.dtypes)))
    numeric_df = df.selectExpr(
        *[f"double({quote(name)})" for name in feature_names] or ["0D"]
    )
    # Centre the per-task means on one of them, so the deltas stay small and are exactly zero for equal means.
    pair_window = Window.partitionBy("a", "b").orderBy(
        desc("n"), "anchor_a", "anchor_b", "shift_a", "shift_b"
    )
    mean_deltas = {
        f"gap_{side}": sum(
            col(component) - F.first(component).over(pair_window)
            for component in (f"anchor_{side}", f"shift_{side}")
        )
        for side in "ab"
    }
    merged_moments = [
        expr(
            f"sum({x}{y}) + sum(n * gap_{x} * gap_{y}) - sum(n * gap_{x}) * sum(n * gap_{y}) / sum(n) AS {x}{y}"
        )
        for x, y in ("aa", "bb", "ab")
    ]
    names_sql = collection_literal_sql(feature_names, "array<string>")
    return (
        map_batches(numeric_df, _compute_pair_moments, to_ddl(_PAIR_SCHEMA))
        .withColumns(mean_deltas)
        .groupBy("a", "b")
        .agg(F.sum("n").cast("bigint").alias("shared_rows"), *merged_moments)
        .filter(f"shared_rows >= {min_shared_rows} AND aa > 0 AND bb > 0")
        .selectExpr(
            f"{names_sql}[int(a)] AS column_a",
            f"{names_sql}[int(b)] AS column_b",
            "shared_rows",
            "greatest(-1D, least(1D, try_divide(ab, sqrt(aa) * sqrt(bb)))) AS correlation",
        )
    )
