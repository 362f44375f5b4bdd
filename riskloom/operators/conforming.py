"""Cast and reorder DataFrame columns to match a target schema."""

from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.casts import convert_sql, parse_sql
from riskloom.functions.sql import array_sql, quote
from riskloom.operators.columnwise import cells, aggregate_per_column
from riskloom.schema import INTEGER_TYPES, SchemaDict


def conform(df: DataFrame, schema: SchemaDict) -> DataFrame:
    """Select and cast exactly the columns in ``schema``. Missing columns and failed casts become null."""
    source_types = dict(df.dtypes)
    column_exprs: dict[str, str] = {}
    string_cols_by_type: dict[str, list[str]] = defaultdict(list)
    for name, data_type in schema.items():
        if name not in source_types:
            column_exprs[name] = f"CAST(NULL AS {data_type})"
        elif source_types[name] == "string" and data_type != "string":
            column_exprs[name] = (
                f"{quote(f'_as_{data_type}')}[{len(string_cols_by_type[data_type])}]"
            )
            string_cols_by_type[data_type].append(quote(name))
        else:
            column_exprs[name] = convert_sql(quote(name), source_types[name], data_type)

    # One loop per type is JIT-compiled much sooner than a separate copy of the parser for each column.
    parse_exprs = [
        f"transform({array_sql(string_cols)}, text -> {parse_sql('text', data_type)}) AS {quote(f'_as_{data_type}')}"
        for data_type, string_cols in string_cols_by_type.items()
    ]
    return df.selectExpr("*", *parse_exprs).selectExpr(
        *[f"{expr} AS {quote(name)}" for name, expr in column_exprs.items()]
    )


def count_cast_losses(
    nulls_before_df: DataFrame, nulls_after_df: DataFrame
) -> DataFrame:
    """Count each conformed column's ``non_null`` and ``lost`` values from the null counts before and after casting."""
    before_df = nulls_before_df.selectExpr(
        "column_name", "row_count - null_count AS source_values"
    )
    after_df = nulls_after_df.selectExpr(
        "column_name", "row_count - null_count AS non_null"
    )
    joined_df = after_df.join(before_df, "column_name", "left")
    return joined_df.selectExpr(
        "column_name", "non_null", "zeroifnull(source_values) - non_null AS lost"
    )


def compute_integer_checksums(df: DataFrame) -> DataFrame:
    """Compute an ``int_sum`` checksum for each integer column, summing as double to avoid overflow."""
    integer_schema = {
        name: data_type for name, data_type in df.dtypes if data_type in INTEGER_TYPES
    }
    values_df = cells(df, list(map(quote, integer_schema)), "double")
    return aggregate_per_column(
        values_df, integer_schema, F.sum("value").alias("int_sum")
    ).select("column_name", "int_sum")
