"""Parse raw messages into typed events.

A message is a valid event if its value is exactly one well-formed UTF-8 JSON object whose
``transactionid`` is a 64-bit integer. Producers built on pandas write missing values as a bare
``NaN``, so it is accepted as null. Keys are case-sensitive, unknown keys are ignored, and duplicate
keys take their last value. A field with a type mismatch becomes null without invalidating the event.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_except,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    from_json,
    get,
    json_array_length,
    json_object_keys,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    reverse,
    size,
    substr,
    transform,
    try_validate_utf8,
    when,
    zeroifnull,
)

from riskloom.functions.evaluation import evaluate_once
from riskloom.functions.sql import collection_literal_sql, to_ddl, quote
from riskloom.operators.columnwise import cells, aggregate_per_column
from riskloom.schema import KEY, MESSAGE_SCHEMA, POSITION_SCHEMA, SchemaDict

REJECT_SCHEMA: SchemaDict = MESSAGE_SCHEMA | {"reason": "string"}

# Spark populates this field whenever any part of a message fails to parse.
_CORRUPT_RECORD_COLUMN = "_flaw"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# A quote that follows a letter or digit can only close a string, so this NaN is a member's value.
_NAN_AFTER_NAME = r'NaN(?<=\w": ?NaN)'
_ONLY_CLOSING_BRACE_IS_LAST = r"^(?>[^}]*)}[ \t\r\n]*\z"

# The two _UP_TO_* patterns resume from the previous match and skip whole string literals, so string
# contents are never modified. Possessive quantifiers keep matching linear in the input length.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_UP_TO_BARE_NAN = rf'\G([^"N]*+(?:{_STRING}[^"N]*+)*+)NaN'
_UP_TO_MEMBER_NAME = rf'\G([^"]*+(?:{_STRING}(?!\s*+:)[^"]*+)*+)({_STRING}\s*+:)'


def _parse_json(json_text: Column, schema: SchemaDict) -> Column:
    return from_json(
        json_text,
        to_ddl(schema | {_CORRUPT_RECORD_COLUMN: "string"}),
        _STRICT_JSON_OPTIONS,
    )


def _is_single_json_object(json_text: Column) -> Column:
    """Check for a well-formed JSON object with no trailing content, which Spark's parser would ignore."""

    def wrapped_array_length(suffix: str) -> Column:
        return json_array_length(concat(lit("["), json_text, lit(suffix)))

    return (
        _parse_json(json_text, {})[_CORRUPT_RECORD_COLUMN].isNull()
        & (wrapped_array_length("]") == 1)
        & (wrapped_array_length(",0]") == 2)
    )


def _nullify_duplicate_keys(json_text: Column) -> Column:
    """Reset duplicate keys to null before each occurrence, so a mistyped last value cannot expose an earlier one."""
    keys = json_object_keys(json_text)
    nullified_json = regexp_replace(json_text, _UP_TO_MEMBER_NAME, "$1$2null,$2")
    return when(size(keys) > size(array_distinct(keys)), nullified_json).otherwise(
        json_text
    )


def parse_messages(
    messages_df: DataFrame,
    fields: SchemaDict,
    source_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add an ``event`` struct with the key and ``fields``, and a rejection ``reason`` for invalid messages.

    The reason is ``empty``, ``malformed``, ``no_key`` or null. Flat, error-free messages are parsed
    once; only the rest take the slow path. Request only the fields you need, as the others are skipped.
    ``source_names`` maps the key or field names to their names in the messages, where those differ.
    """
    target_schema = fields | {KEY: "bigint"}
    source_schema = {
        (source_names or {}).get(name, name): data_type
        for name, data_type in target_schema.items()
    }
    decoded = try_validate_utf8(col("msg_value").cast("string"))
    json_text = col("json_text")
    initial_parse = col("attempt")
    is_fast_path = col("is_plain")
    event = when(is_fast_path, initial_parse).when(
        _is_single_json_object(json_text),
        _parse_json(_nullify_duplicate_keys(json_text), source_schema),
    )
    reason = (
        when(zeroifnull(octet_length("msg_value")) == 0, "empty")
        .when(col("event").isNull(), "malformed")
        .when(col("event")[KEY].isNull(), "no_key")
    )
    return (
        messages_df.withColumn(
            "json_text", regexp_replace(decoded, _NAN_AFTER_NAME, "null")
        )
        .withColumn("attempt", _parse_json(json_text, source_schema))
        .withColumn(
            "is_plain",
            initial_parse[_CORRUPT_RECORD_COLUMN].isNull()
            & json_text.rlike(_ONLY_CLOSING_BRACE_IS_LAST),
        )
        .withColumn(
            "json_text",
            when(is_fast_path, json_text).otherwise(
                regexp_replace(json_text, _UP_TO_BARE_NAN, "$1null")
            ),
        )
        .withColumn(
            "event",
            evaluate_once(
                event.cast(
                    f"struct<{to_ddl(target_schema | {_CORRUPT_RECORD_COLUMN: 'string'})}>"
                )
            ),
        )
        .withColumn("reason", reason)
        .drop("attempt", "is_plain")
    )


def is_valid_event() -> Column:
    return col("reason").isNull()


def flatten(parsed_df: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Select ``passthrough_cols`` from parsed messages, followed by one column per event field."""
    return parsed_df.select(*passthrough_cols, "event.*").drop(_CORRUPT_RECORD_COLUMN)


def extract_events(
    messages_df: DataFrame,
    fields: SchemaDict,
    source_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return one flattened row per valid event, with its message's position columns."""
    return flatten(
        parse_messages(messages_df, fields, source_names).where(is_valid_event()),
        *POSITION_SCHEMA,
    )


def clear_accepted_payloads(parsed_df: DataFrame) -> DataFrame:
    """Null out the raw key and value of accepted messages to save space. Rejected messages keep theirs."""
    raw_if_rejected = [
        when(~is_valid_event(), col(name)).alias(name)
        for name in ("msg_key", "msg_value")
    ]
    return parsed_df.select(*POSITION_SCHEMA, *raw_if_rejected, "reason", "event")


def with_repaired_keys(parsed_df: DataFrame, key: str = KEY) -> DataFrame:
    """Repair ``no_key`` messages whose key is only misnamed or mistyped, and flag them as ``recovered``.

    Candidates are top-level members whose name matches ``key``, ignoring ASCII case and underscores.
    Whole numbers below 2 ** 53 and digit strings are accepted as IDs, and must all resolve to the same ID.
    """
    # Prefix every JSON string with a letter so that quoted values are still identifiable after parsing.
    prefixed_json = regexp_replace("json_text", rf'"({_STRING[1:]})', '"s$1')
    members = map_entries(
        from_json(prefixed_json, "map<string, string>", _STRICT_JSON_OPTIONS)
    )
    key_pattern = rf"(?i)\As_*{'_*'.join(map(re.escape, key.replace('_', '')))}_*\z"
    candidates = when(
        col("reason") == "no_key",
        F.filter(members, lambda member: member["key"].rlike(key_pattern)),
    )

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return (
            array_position(reverse("_candidates.key"), member["key"])
            == size("_candidates") - index
        )

    def parse_id(member: Column) -> Column:
        raw_value = member["value"]
        numeric_value = member["value"].try_cast("double")
        quoted_id = when(
            raw_value.rlike(r"\As[0-9]+\z"),
            substr(raw_value, lit(2)).try_cast("bigint"),
        )
        return quoted_id.when(
            (F.abs(numeric_value) < 2**53) & (numeric_value % 1 == 0),
            numeric_value.try_cast("bigint"),
        )

    ids = array_distinct(
        array_compact(transform(F.filter("_candidates", is_last_occurrence), parse_id))
    )
    return (
        parsed_df.withColumn("_candidates", evaluate_once(candidates))
        .withColumn("_ids", evaluate_once(ids))
        .withColumn("recovered", coalesce(size("_ids") == 1, lit(False)))
        .withColumn(
            "event", when(col("recovered"), col("event").withField(KEY, get("_ids", 0)))
        )
        .drop("_candidates", "_ids")
    )


def profile_field_quality(messages_df: DataFrame, fields: SchemaDict) -> DataFrame:
    """Count the events in which each field is valid, empty or mistyped."""
    events_df = parse_messages(messages_df, fields).where(is_valid_event())
    # Reparse as strings to distinguish type mismatches (non-null) from empty fields (still null).
    raw_fields = when(
        col("event")[_CORRUPT_RECORD_COLUMN].isNotNull(),
        _parse_json(col("json_text"), dict.fromkeys(fields, "string")),
    )
    comparison_df = events_df.select("event", evaluate_once(raw_fields).alias("sent"))
    validity_exprs = [
        f"CASE WHEN event.{name} IS NOT NULL THEN true WHEN sent.{name} IS NOT NULL THEN false END"
        for name in map(quote, fields)
    ]
    conditions = {
        "valid_count": col("value"),
        "empty_count": col("value").isNull(),
        "mistyped_count": ~col("value"),
    }
    agg_exprs = [
        count_if(condition).alias(name) for name, condition in conditions.items()
    ]
    summary_df = aggregate_per_column(
        cells(comparison_df, validity_exprs, "boolean"), fields, *agg_exprs
    )
    return summary_df.select("column_name", *conditions).fillna(0)


def find_unknown_fields(messages_df: DataFrame, fields: SchemaDict) -> DataFrame:
    """Find top-level event keys not in ``fields``, with their event counts and first and last seen times."""
    known_fields = expr(collection_literal_sql([KEY, *fields], "array<string>"))
    unknown_fields = array_except(json_object_keys("json_text"), known_fields)
    return (
        parse_messages(messages_df, {})
        .where(is_valid_event())
        .select(explode(unknown_fields).alias("field_name"), "msg_time")
        .groupBy("field_name")
        .agg(
            count("*").alias("event_count"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
    )
