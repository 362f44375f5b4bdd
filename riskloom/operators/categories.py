"""Categorical encoding: a code is the value's rank in its column by descending count, with ties in code point order."""

import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat,
    desc,
    lit,
    spark_partition_id,
    when,
)

from riskloom.functions.evaluation import without_whole_stage_codegen_sql
from riskloom.functions.missing import fill_string_sql
from riskloom.functions.sql import collection_literal_sql, quote
from riskloom.operators.columnwise import cells
from riskloom.operators.running import with_running_totals
from riskloom.runtime import checkpoint_dataframe
from riskloom.schema import categorical_features

# The trees have 2000 bins per feature, one of which is reserved for categories unseen in training.
MAX_CATEGORIES = 1999

_CATEGORIES_PER_BUCKET = 8


class TooManyCategoriesError(ValueError):
    """A string column's cardinality is too high for a categorical feature."""


def count_categories(df: DataFrame, null_as_unknown: bool = False) -> DataFrame:
    """Compute ``(column_name, category, row_count)`` for all categorical features in one pass, by exact string match."""
    columns = list(categorical_features(dict(df.dtypes)))
    unpivoted = cells(
        df,
        [fill_string_sql(name) if null_as_unknown else quote(name) for name in columns],
        "string",
    )
    counts = (
        unpivoted.filter(col("value").isNotNull()).groupBy("column_no", "value").count()
    )
    column_name_sql = (
        f"{collection_literal_sql(columns, 'array<string>')}[column_no] AS column_name"
    )
    return counts.selectExpr(column_name_sql, "value AS category", "count AS row_count")


def rank_categories(counts: DataFrame) -> DataFrame:
    """Add each category's zero-based ``code`` within its column, with no limit on cardinality."""
    sort_keys = [desc("row_count"), asc("category")]
    ranked = with_running_totals(counts, ["column_name"], sort_keys, code=lit(1))
    return ranked.withColumn("code", (col("code") - 1).cast("int"))


def collect_vocabularies(
    counts: DataFrame, columns: Sequence[str], limit: int = MAX_CATEGORIES
) -> dict[str, list[str]]:
    """Collect each column's categories in code order. Raises, naming the column, if one has more than ``limit``."""
    vocabularies: dict[str, list[str]] = {name: [] for name in columns}
    # If this truncates the result, at least one column already exceeds the limit in the collected rows.
    rows = counts.limit(len(columns) * limit + 1).collect()
    for row in sorted(rows, key=lambda row: (-row.row_count, row.category)):
        vocabularies[row.column_name].append(row.category)
    oversized = [
        name for name, categories in vocabularies.items() if len(categories) > limit
    ]
    if oversized:
        raise TooManyCategoriesError(
            f"More than {limit} categories in text feature {', '.join(oversized)}."
        )
    return vocabularies


def category_code_sql(value_sql: str, categories: Sequence[str]) -> str:
    """Build SQL for a value's index in ``categories`` as a double, or ``len(categories)`` if null or unseen.

    The categories are inlined in the query plan as a hash table, so a rare or unseen value costs no
    more than a frequent one. CRC-32 is used because Python and Spark compute it identically.
    """
    unseen_code = len(categories)
    num_buckets = 1 + len(categories) // _CATEGORIES_PER_BUCKET
    bucket_values = [[] for _ in range(num_buckets)]
    bucket_codes = [[unseen_code] for _ in range(num_buckets)]
    for code, category in enumerate(categories):
        bucket_index = zlib.crc32(category.encode()) % num_buckets
        bucket_values[bucket_index].append(category)
        bucket_codes[bucket_index].append(code)
    bucket_sql = f"int(crc32({value_sql}) % {num_buckets})" if num_buckets > 1 else "0"
    position_sql = f"int(array_position({collection_literal_sql(bucket_values, 'array<array<string>>')}[{bucket_sql}], {value_sql}))"
    return f"double(coalesce({collection_literal_sql(bucket_codes, 'array<array<int>>')}[{bucket_sql}][{position_sql}], {unseen_code}))"


def _with_inline_codes(
    df: DataFrame, vocabularies: Mapping[str, Sequence[str]]
) -> DataFrame:
    code_exprs = without_whole_stage_codegen_sql(
        category_code_sql(quote(name), categories)
        for name, categories in vocabularies.items()
    )
    aliased_exprs = {
        name: f"{expr} AS {quote(name)}" for name, expr in zip(vocabularies, code_exprs)
    }
    return df.selectExpr(*[aliased_exprs.get(name, quote(name)) for name in df.columns])


def _with_joined_codes(
    df: DataFrame,
    name: str,
    top_categories: Sequence[str],
    ranked: DataFrame,
    vocab_size: int,
) -> DataFrame:
    """Encode a column's most frequent categories inline and its long tail with a join.

    Frequent categories and nulls need no lookup. They get join keys that match nothing and vary
    by input partition, so they do not skew the join.
    """
    value = col(quote(name))
    inline_code = F.expr(category_code_sql(quote(name), top_categories))
    in_tail = value.isNotNull() & (col("_inline") == len(top_categories))
    join_key = when(in_tail, concat(lit("="), value)).otherwise(
        spark_partition_id().cast("string")
    )
    tail_codes = ranked.filter(
        (col("column_name") == name) & (col("code") >= len(top_categories))
    )
    tail_codes = tail_codes.select(
        concat(lit("="), "category").alias("_lookup"), col("code").alias("_joined")
    )
    code = when(col("_inline") < len(top_categories), col("_inline")).otherwise(
        coalesce("_joined", lit(vocab_size))
    )
    joined = (
        df.withColumn("_inline", inline_code)
        .withColumn("_lookup", join_key)
        .join(tail_codes, "_lookup", "left")
    )
    return joined.withColumn(name, code).drop("_inline", "_lookup", "_joined")


def with_category_codes(
    df: DataFrame,
    counts: DataFrame,
    columns: Sequence[str],
    inline_limit: int = MAX_CATEGORIES,
) -> DataFrame:
    """Replace the string columns with category codes derived from ``counts``, as doubles under the same names.

    Null and unseen values are encoded as the vocabulary size. Up to ``inline_limit`` categories per
    column are inlined in the query plan and need no shuffle; the rest of a larger vocabulary is joined.
    """
    try:
        return _with_inline_codes(
            df, collect_vocabularies(counts, columns, inline_limit)
        )
    except TooManyCategoriesError:
        ranked = checkpoint_dataframe(rank_categories(counts))
    top_categories = collect_vocabularies(
        ranked.filter(col("code") < inline_limit), columns, inline_limit
    )
    large_vocab_sizes = dict(
        ranked.groupBy("column_name")
        .count()
        .filter(col("count") > inline_limit)
        .collect()
    )
    encoded = _with_inline_codes(
        df,
        {
            name: categories
            for name, categories in top_categories.items()
            if name not in large_vocab_sizes
        },
    )
    for name, vocab_size in large_vocab_sizes.items():
        encoded = _with_joined_codes(
            encoded, name, top_categories[name], ranked, vocab_size
        )
    return encoded
