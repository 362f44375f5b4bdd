"""Helpers for safely building SQL identifiers, literals and DDL schemas."""

import json
import math
from collections.abc import Iterable
from typing import Any

from riskloom.schema import SchemaDict


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: SchemaDict) -> str:
    """Convert a schema to a DDL string in which every column is nullable."""
    return ", ".join(f"{quote(name)} {data_type}" for name, data_type in schema.items())


def double_literal_sql(value: float) -> str:
    """Build a double literal with no loss of precision."""
    return (
        f"{float(value)!r}D" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def string_literal_sql(value: str) -> str:
    """Build a string literal, hex-encoded so that neither escapes nor ``${variables}`` are expanded."""
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def collection_literal_sql(value: Any, data_type: str) -> str:
    """Encode a list or dict as a single constant, which is much faster to plan than one literal per entry."""
    return f"from_json({string_literal_sql(json.dumps(value))}, '{data_type}')"


def utc_sql(timestamp_expr: str = "current_timestamp()") -> str:
    """Convert a timestamp to ``TIMESTAMP_NTZ`` in UTC, regardless of the session time zone."""
    return f"timestampadd(MICROSECOND, unix_micros({timestamp_expr}), TIMESTAMP_NTZ '1970-01-01 00:00:00')"


def array_sql(expressions: Iterable[str]) -> str:
    return f"array({', '.join(expressions)})"


def count_true_sql(conditions: Iterable[str]) -> str:
    """Count the conditions that are true for each row. Conditions must not evaluate to null."""
    return f"size(array_remove({array_sql(conditions)}, false))"
