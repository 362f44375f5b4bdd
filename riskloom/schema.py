"""Column roles and schema definitions for the raw inputs and messages.

A ``SchemaDict`` maps column names to Spark type names, in column order: ``dict(df.dtypes)``.
A column's role is inferred from its type alone, so no other module needs to list features.
"""

import re
from collections.abc import Iterable

SchemaDict = dict[str, str]

KEY = "transactionid"
LABEL = "isfraud"
UNKNOWN = "UNKNOWN"

# The key, the raw label, and the label cast to double.
_NON_FEATURE_COLUMNS = (KEY, LABEL, "label")

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")


def find_column(columns: Iterable[str], target_name: str) -> str | None:
    """Return the column matching ``target_name``, or ``None``. Matching is case-insensitive, as in Spark."""
    return next((name for name in columns if name.lower() == target_name.lower()), None)


def normalize_column_case(
    columns: Iterable[str], canonical_names: Iterable[str]
) -> list[str]:
    """Convert column names to the casing used in ``canonical_names``, leaving unmatched names unchanged."""
    canonical_by_lowercase = {name.lower(): name for name in canonical_names}
    return [canonical_by_lowercase.get(name.lower(), name) for name in columns]


def is_numeric(data_type: str) -> bool:
    return data_type in INTEGER_TYPES + FLOAT_TYPES or data_type.startswith("decimal")


def numeric_features(schema: SchemaDict) -> SchemaDict:
    """Return the numeric columns in schema order, excluding the key and label."""
    return {
        name: dtype
        for name, dtype in schema.items()
        if is_numeric(dtype) and name.lower() not in _NON_FEATURE_COLUMNS
    }


def categorical_features(schema: SchemaDict) -> SchemaDict:
    """Return the string columns in schema order, excluding the key and label."""
    return {
        name: dtype
        for name, dtype in schema.items()
        if dtype == "string" and name.lower() not in _NON_FEATURE_COLUMNS
    }


def get_feature_schema(schema: SchemaDict) -> SchemaDict:
    """Return all feature columns in feature vector order: numeric first, then categorical."""
    return numeric_features(schema) | categorical_features(schema)


def _numbered_columns(prefix: str, count: int, data_type: str) -> SchemaDict:
    return {f"{prefix}{number}": data_type for number in range(1, count + 1)}


TRANSACTION_SCHEMA: SchemaDict = {
    KEY: "bigint",
    LABEL: "int",
    "transactiondt": "int",
    "transactionamt": "double",
    "productcd": "string",
    "card1": "bigint",
    "card2": "double",
    "card3": "double",
    "card4": "string",
    "card5": "double",
    "card6": "string",
    **_numbered_columns("addr", 2, "double"),
    **_numbered_columns("dist", 2, "double"),
    "p_emaildomain": "string",
    "r_emaildomain": "string",
    **_numbered_columns("c", 14, "double"),
    **_numbered_columns("d", 15, "double"),
    **_numbered_columns("m", 9, "string"),
    **_numbered_columns("v", 339, "double"),
}

# Suffixes of the string-typed id_NN columns; the rest are numeric.
_STRING_ID_NUMBERS = (12, 15, 16, 23, 27, 28, 29, 30, 31, 33, 34, 35, 36, 37, 38)

IDENTITY_SCHEMA: SchemaDict = {
    KEY: "bigint",
    **{
        f"id_{number:02}": "string" if number in _STRING_ID_NUMBERS else "double"
        for number in range(1, 39)
    },
    "devicetype": "string",
    "deviceinfo": "string",
}

MERGED_SCHEMA: SchemaDict = IDENTITY_SCHEMA | TRANSACTION_SCHEMA
FEED_SCHEMAS: dict[str, SchemaDict] = {
    "transaction": TRANSACTION_SCHEMA,
    "identity": IDENTITY_SCHEMA,
}

# Column names that use mixed case in the payment processor's exports.
_MIXED_CASE_NAMES = (
    "TransactionID",
    "isFraud",
    "TransactionDT",
    "TransactionAmt",
    "ProductCD",
    "P_emaildomain",
    "R_emaildomain",
    "DeviceType",
    "DeviceInfo",
)


def export_spellings(columns: Iterable[str]) -> dict[str, str]:
    """Map each column name to its casing in the payment processor's exports.

    Names made of a single letter followed by digits are uppercased, e.g. ``V339``.
    """
    return {
        name: (
            name.upper()
            if re.fullmatch(r"[a-z]\d+", name)
            else find_column(_MIXED_CASE_NAMES, name) or name
        )
        for name in columns
    }


# A raw message: partition, offset and timestamp, plus the binary key and value.
POSITION_SCHEMA: SchemaDict = {
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_time": "timestamp_ntz",
}
MESSAGE_SCHEMA: SchemaDict = POSITION_SCHEMA | {
    "msg_key": "binary",
    "msg_value": "binary",
}

# Columns common to all stored predictions.
SCORE_SCHEMA: SchemaDict = {
    KEY: "bigint",
    "prediction": "double",
    "probability": "array<double>",
}

# Streaming predictions also record the source message and the scoring timestamp (UTC).
SCORED_AT = "scored_at"
LINEAGE_SCHEMA: SchemaDict = POSITION_SCHEMA | {SCORED_AT: "timestamp_ntz"}
