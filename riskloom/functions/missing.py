"""Expressions for handling null, NaN and infinite values."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from riskloom.functions.sql import count_true_sql, double_literal_sql, quote
from riskloom.schema import FLOAT_TYPES, UNKNOWN


def nan_as_null_sql(name: str, data_type: str) -> str:
    return f"nanvl({quote(name)}, NULL)" if data_type in FLOAT_TYPES else quote(name)


def null_indicator_sql(name: str) -> str:
    """Map non-null values to 0.0 and preserve nulls, so that columns of any type can be counted the same way."""
    return f"if({quote(name)} IS NULL, NULL, 0D)"


def finite_or_null_sql(name: str) -> str:
    """Replace NaN and infinite values in a floating-point column with null. Spark orders NaN above infinity."""
    return (
        f"if(abs({quote(name)}) < {double_literal_sql(math.inf)}, {quote(name)}, NULL)"
    )


def fill_numeric_sql(name: str, fill_value: float) -> str:
    """Cast a numeric column to double and replace null and NaN with ``fill_value``."""
    fill_literal = double_literal_sql(fill_value)
    return f"coalesce(nanvl(CAST({quote(name)} AS DOUBLE), {fill_literal}), {fill_literal})"


def fill_string_sql(name: str) -> str:
    return f"coalesce({quote(name)}, '{UNKNOWN}')"


def filled_fields(columns: Iterable[str]) -> Column:
    """Count the non-null values per row across the given columns."""
    return expr(count_true_sql(f"{quote(name)} IS NOT NULL" for name in columns)).alias(
        "filled_fields"
    )
