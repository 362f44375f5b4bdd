"""Parse and validate raw CSV lines."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    from_csv,
    get,
    lit,
    trim,
    when,
)

from riskloom.functions.casts import parse_sql
from riskloom.functions.evaluation import evaluate_once
from riskloom.functions.sql import array_sql, to_ddl, quote
from riskloom.operators.columnwise import cells, aggregate_per_column
from riskloom.operators.conforming import conform
from riskloom.operators.pruning import is_sparse
from riskloom.schema import KEY, SchemaDict
from riskloom.sources.csv_files import DIALECT

BLANK = "blank"
WRONG_WIDTH = "wrong_width"
NO_KEY = "no_key"
BAD_VALUE = "bad_value"

# Placeholders that exports use for missing numeric values.
NULL_TOKENS = ("n/a", "N/A", "NA", "NaN", "nan", "null", "NULL", "None")

_CORRUPT_RECORD_COLUMN = "_misfit_line"
_TYPE_WIDENING_ORDER = ("int", "bigint", "double", "string")


def _field_sql(name: str) -> str:
    return f"fields.{quote(name)}"


def split_lines(
    lines_df: DataFrame, columns: Sequence[str], key: str | None = KEY
) -> DataFrame:
    """Split ``line_text`` into raw string ``fields`` (null if empty) and add a rejection ``reason``.

    The reason is ``blank``, ``wrong_width``, ``no_key`` (the key is not a 64-bit integer), or null
    for valid lines. Pass ``key=None`` to skip key validation.
    """
    schema = to_ddl(dict.fromkeys([*columns, _CORRUPT_RECORD_COLUMN], "string"))
    fields = from_csv(
        "line_text",
        lit(schema),
        {**DIALECT, "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    reason = when(trim("line_text") == "", BLANK).when(
        F.expr(_field_sql(_CORRUPT_RECORD_COLUMN)).isNotNull(), WRONG_WIDTH
    )
    if key:
        reason = reason.when(
            F.expr(parse_sql(_field_sql(key), "bigint")).isNull(), NO_KEY
        )
    return lines_df.withColumn("fields", evaluate_once(fields)).withColumn(
        "reason", reason
    )


def parse_lines(split_df: DataFrame, schema: SchemaDict) -> DataFrame:
    """Cast each line's fields to ``schema``, adding ``_file_name`` and, if rejected, ``_reason`` and ``_line``."""
    metadata_exprs = {
        "_file_name": "file_name",
        "_reason": "reason",
        "_line": "if(reason IS NULL, NULL, line_text)",
    }
    flat_df = split_df.selectExpr(
        "fields.*", *[f"{expr} AS {name}" for name, expr in metadata_exprs.items()]
    )
    return conform(flat_df, schema | dict.fromkeys(metadata_exprs, "string"))


def _has_bad_value(schema: SchemaDict) -> Column:
    checks = ["false"]
    for data_type in sorted(set(schema.values()) - {"string"}):
        fields_sql = array_sql(
            _field_sql(name) for name in schema if schema[name] == data_type
        )
        checks.append(
            f"exists({fields_sql}, text -> text IS NOT NULL AND {parse_sql('text', data_type)} IS NULL)"
        )
    return F.expr(" OR ".join(checks))


def audit_files(lines_df: DataFrame, schema: SchemaDict) -> DataFrame:
    """Count each archived file's lines, excluding the header, as good or under their first validation failure."""
    status = coalesce("reason", when(_has_bad_value(schema), BAD_VALUE), lit("good"))
    validated_df = split_lines(lines_df, list(schema)).withColumn(
        "verdict", when(col("line_no") > 0, status)
    )
    counters = {
        "blank_lines": BLANK,
        "wrong_width": WRONG_WIDTH,
        "no_key": NO_KEY,
        "bad_value": BAD_VALUE,
        "good_lines": "good",
    }
    return validated_df.groupBy("file_name", "feed").agg(
        count("verdict").alias("data_lines"),
        *[
            count_if(col("verdict") == value).alias(name)
            for name, value in counters.items()
        ],
    )


def infer_columns(lines_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Infer each column's narrowest compatible type, count its nulls and flag it if too sparse.

    Uses every line with the expected field count. All-null columns default to string.
    """
    valid_df = split_lines(lines_df, columns, key=None).filter(col("reason").isNull())
    # Most fields have low cardinality, so classify each distinct value only once.
    value_counts_df = (
        cells(valid_df, [_field_sql(name) for name in columns], "string")
        .groupBy("column_no", "value")
        .count()
    )
    type_cases = [
        f"WHEN {parse_sql('value', data_type)} IS NOT NULL THEN {rank}"
        for rank, data_type in enumerate(_TYPE_WIDENING_ORDER)
    ]
    summary_df = aggregate_per_column(
        value_counts_df,
        dict.fromkeys(columns, "string"),
        get(
            lit(list(_TYPE_WIDENING_ORDER)),
            F.max(F.expr(f"CASE {' '.join(type_cases)} END")),
        ).alias("fitting_type"),
        F.sum("count").alias("row_count"),
        F.sum(when(col("value").isNull(), col("count"))).alias("null_count"),
    )
    return summary_df.fillna(0, ["row_count", "null_count"]).select(
        "column_name",
        "column_no",
        coalesce("fitting_type", "data_type").alias("data_type"),
        "row_count",
        "null_count",
        is_sparse().alias("sparse"),
    )


def infer_types(df: DataFrame, columns: Sequence[str]) -> SchemaDict:
    """Infer types for string columns: ``bigint`` if all integers, else ``double`` if all finite, else ``string``.

    Nulls and null tokens are ignored, so a single ``n/a`` cannot widen a numeric column to string.
    """
    candidate_types = ("bigint", "double", "string")
    rank_sql = f"""CASE WHEN {parse_sql("value", "bigint")} IS NOT NULL THEN 0
        WHEN abs({parse_sql("value", "double")}) < double('inf') THEN 1 ELSE 2 END"""
    values_df = (
        cells(df, list(map(quote, columns)), "string")
        .distinct()
        .filter(~col("value").isin(*NULL_TOKENS))
    )
    type_ranks = (
        dict(values_df.groupBy("column_no").agg(F.max(F.expr(rank_sql))).collect())
        if columns
        else {}
    )
    return {
        name: candidate_types[type_ranks.get(index, 0)]
        for index, name in enumerate(columns)
    }
