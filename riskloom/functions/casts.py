"""Safe casts that return null instead of raising on invalid or out-of-range values."""

from riskloom.functions.sql import string_literal_sql
from riskloom.schema import FLOAT_TYPES, INTEGER_TYPES, is_numeric

# Validating the format before casting rejects Java-specific literals such as "12f" and avoids a JVM
# exception for every non-numeric string.
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *$"
_NUMBER_PATTERN = r"^ *(?:[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|Infinity|inf)|NaN) *$"

_INTEGER_BITS = {"tinyint": 8, "smallint": 16, "int": 32, "bigint": 64}

# The smallest double that overflows to infinity when cast to float.
_FLOAT_OVERFLOW = 2.0**128 - 2.0**103

# Accepted boolean strings, in lowercase.
_TRUE_STRINGS = ("t", "true", "y", "yes", "1")
_FALSE_STRINGS = ("f", "false", "n", "no", "0")


def parse_sql(expr: str, data_type: str) -> str:
    """Build SQL that parses a string expression as ``data_type``. ``3.0`` is a valid double but not an integer."""
    if data_type == "string":
        return expr
    if data_type == "boolean":
        token = f"lower(trim({expr}))"
        return f"CASE WHEN {token} IN {_TRUE_STRINGS} THEN true WHEN {token} IN {_FALSE_STRINGS} THEN false END"
    if is_numeric(data_type):
        pattern = _INTEGER_PATTERN if data_type in INTEGER_TYPES else _NUMBER_PATTERN
        return f"if({expr} RLIKE {string_literal_sql(pattern)}, try_cast({expr} AS {data_type}), NULL)"
    return f"try_cast({expr} AS {data_type})"


def convert_sql(expr: str, source_type: str, target_type: str) -> str:
    """Build SQL that casts a non-string expression. Casts to integer types truncate toward zero."""
    if source_type == target_type:
        return expr
    cast_expr = f"try_cast({expr} AS {target_type})"
    if (source_type, target_type) == ("double", "float"):
        overflow_condition = (
            f"abs({expr}) >= {_FLOAT_OVERFLOW}D AND abs({expr}) < double('inf')"
        )
        return f"if({overflow_condition}, NULL, CAST({expr} AS FLOAT))"
    if source_type in FLOAT_TYPES and target_type in INTEGER_TYPES:
        # Spark's own range check incurs an exception for every NaN and accepts 2^63.
        return (
            f"if({expr} < {2 ** (_INTEGER_BITS[target_type] - 1)}D, {cast_expr}, NULL)"
        )
    return cast_expr
