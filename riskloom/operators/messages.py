"""Serialize rows as keyed JSON messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_json,
    is_variant_null,
    lit,
    map_values,
    size,
    struct,
    to_json,
    try_element_at,
)

from riskloom.functions.evaluation import evaluate_once, without_whole_stage_codegen_sql
from riskloom.functions.hashing import message_key
from riskloom.functions.missing import finite_or_null_sql
from riskloom.functions.sql import count_true_sql, quote
from riskloom.schema import FLOAT_TYPES, KEY, SchemaDict


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinite values with null, since JSON cannot represent them."""
    float_cols = [name for name, data_type in df.dtypes if data_type in FLOAT_TYPES]
    finite_exprs = dict(
        zip(
            float_cols,
            without_whole_stage_codegen_sql(map(finite_or_null_sql, float_cols)),
        )
    )
    return df.selectExpr(
        *[
            f"{finite_exprs.get(name, quote(name))} AS {quote(name)}"
            for name in df.columns
        ]
    )


def _payload() -> Column:
    return to_json(struct("*"), {"ignoreNullFields": "false"})


def to_payloads(df: DataFrame, key: str = KEY) -> DataFrame:
    """Return each row's key, JSON ``payload`` and ``null_fields`` count.

    The payload is one line of strict JSON with a member for every column, in schema order.
    """
    null_count = expr(count_true_sql(f"{quote(name)} IS NULL" for name in df.columns))
    return nullify_non_finite(df).select(
        key, _payload().alias("payload"), null_count.alias("null_fields")
    )


def to_messages(df: DataFrame, key: str = KEY) -> DataFrame:
    """Serialize each row of a batch or streaming DataFrame as a binary ``(msg_key, msg_value)`` message."""
    return nullify_non_finite(df).select(
        message_key(key).cast("binary").alias("msg_key"),
        _payload().cast("binary").alias("msg_value"),
    )


def describe_messages(messages_df: DataFrame, fields: SchemaDict) -> DataFrame:
    """Return each published message's key as a string, the given fields, ``field_count`` and ``null_fields``."""
    members = from_json(col("msg_value").cast("string"), "map<string, variant>")
    null_values = F.filter(
        map_values("members"), lambda member: member.isNull() | is_variant_null(member)
    )
    return messages_df.select("msg_key", members.alias("members")).select(
        col("msg_key").cast("string"),
        *[
            try_element_at("members", lit(name)).cast(data_type).alias(name)
            for name, data_type in fields.items()
        ],
        size("members").alias("field_count"),
        size(null_values).alias("null_fields"),
    )


def summarize_json_types(messages_df: DataFrame, key: str = KEY) -> DataFrame:
    """Return each published message's key, field counts by JSON type, sum of doubles and total string length."""
    members = from_json(col("msg_value").cast("string"), "map<string, variant>")
    typed_values_sql = "transform(map_values(members), value -> struct(left(schema_of_variant(value), 3) AS kind, value)) AS typed"
    return (
        messages_df.select(evaluate_once(members).alias("members"))
        .select(col("members")[key].cast("bigint").alias(KEY), expr(typed_values_sql))
        .selectExpr(
            KEY,
            "size(filter(typed, member -> member.kind = 'BIG')) AS integer_fields",
            "filter(typed, member -> member.kind IN ('DEC', 'DOU')).value AS doubles",
            "filter(typed, member -> member.kind = 'STR').value AS texts",
            "size(typed) AS members",
        )
        .selectExpr(
            KEY,
            "integer_fields",
            "size(doubles) AS double_fields",
            "size(texts) AS text_fields",
            "members - integer_fields - size(doubles) - size(texts) AS null_fields",
            "aggregate(doubles, 0D, (total, value) -> total + double(value)) AS double_sum",
            "aggregate(texts, 0, (total, value) -> total + length(string(value))) AS text_chars",
        )
    )


def count_by_message_key(df: DataFrame, key: str = KEY) -> DataFrame:
    """Count the rows and distinct payments that map to each message key."""
    payment_counts_df = df.groupBy(key).count()
    return payment_counts_df.groupBy(message_key(key).alias("msg_key")).agg(
        F.sum("count").alias("row_count"), count("*").alias("payments")
    )
