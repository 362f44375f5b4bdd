"""Detection of columns with too many nulls to use as features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, lower, try_divide

from riskloom.schema import KEY, LABEL

MAX_NULL_FRACTION = 0.9


def is_sparse(max_null_fraction: float = MAX_NULL_FRACTION) -> Column:
    """Return whether a profiled column's null fraction is strictly above the threshold; false for empty tables."""
    return coalesce(
        try_divide("null_count", "row_count") > max_null_fraction, lit(False)
    )


def find_sparse_columns(
    profile: DataFrame, max_null_fraction: float = MAX_NULL_FRACTION
) -> list[str]:
    """Return the sparse columns of a profiled table in schema order, always excluding the key and label."""
    sparse_df = profile.filter(
        is_sparse(max_null_fraction) & ~lower("column_name").isin(KEY, LABEL)
    )
    return [
        name
        for _, name in sorted(sparse_df.select("column_no", "column_name").collect())
    ]
