"""Input contract shared by all operators that take a DataFrame of documents.

* Rows with a null id are dropped, since results cannot reference them.
* Rows with the same id are deduplicated, keeping the row with the lexicographically greatest text.
* Null text is treated as an empty string. Texts are never truncated.
* Extra columns are read only when requested, so their names cannot collide with an operator's.
* An empty input produces an empty result with the usual schema.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct

# Broadcast threshold for narrow tables of a few numeric columns. Larger tables are shuffled.
MAX_BROADCAST_ROWS = 500_000


def select_exact_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Select the first exact match for each column name, even if Spark would consider the name ambiguous."""
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(
            f"Expected the columns {missing}, but found only {df.columns}."
        )
    positional_df = df.toDF(*[f"_{index}" for index in range(len(df.columns))])
    return positional_df.select(
        *[col(f"_{df.columns.index(name)}").alias(name) for name in columns]
    )


def deduplicate_by_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """Keep the greatest row for each non-null key, ordering by ``columns``.

    Duplicates are checked first by reading only the key column, so unique input avoids a full-row shuffle.
    """
    keyed_df = (
        select_exact_columns(df, key, *columns)
        .withColumn(key, col(key).cast("long"))
        .filter(col(key).isNotNull())
    )
    if keyed_df.groupBy(key).count().filter("count > 1").isEmpty():
        return keyed_df
    return (
        keyed_df.groupBy(key)
        .agg(F.max(struct(*columns)).alias("_row"))
        .select(key, "_row.*")
    )


def documents(df: DataFrame, passthrough_cols: Sequence[str] = ()) -> DataFrame:
    """Apply this module's input contract and return ``doc_id``, ``text`` and ``passthrough_cols``."""
    return deduplicate_by_key(df, "doc_id", "text", *passthrough_cols).withColumn(
        "text", coalesce("text", lit(""))
    )


def total_bytes(df: DataFrame, column: str = "text") -> int:
    return df.agg(F.sum(octet_length(column))).first()[0] or 0
