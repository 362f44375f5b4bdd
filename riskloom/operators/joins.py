"""Join payments to their identity records and report on join coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline_outer,
    lit,
    nanvl,
    struct,
    try_divide,
    zeroifnull,
)

from riskloom.functions.missing import fill_string_sql
from riskloom.operators.columnwise import union_all
from riskloom.operators.skew import skew_aware_join
from riskloom.schema import KEY, LABEL


def attach_identity(
    transactions_df: DataFrame, identities_df: DataFrame, join_key: str = KEY
) -> DataFrame:
    """Inner join transactions to identities, returning the join key, transaction columns, then identity columns.

    Both sides grow with transaction volume, so neither gets a broadcast hint.
    """
    return skew_aware_join(transactions_df, identities_df, join_key)


def count_rows_per_key(**tables: DataFrame) -> DataFrame:
    """Count rows per key, with one count column for each named table.

    Multiplying these counts gives the join cardinality without materializing the join.
    """
    tagged_df = union_all(
        df.select(KEY, lit(index).alias("source"))
        for index, df in enumerate(tables.values())
    )
    count_exprs = [
        count_if(col("source") == index).alias(name)
        for index, name in enumerate(tables)
    ]
    return tagged_df.groupBy(KEY).agg(*count_exprs)


def compute_join_shape(
    transactions_df: DataFrame, identities_df: DataFrame
) -> DataFrame:
    """Compute ``row_count`` and ``column_count`` for the ``transaction``, ``identity`` and ``joined`` tables."""
    left_width = len(transactions_df.columns)
    right_width = len(identities_df.columns)
    tables = {
        "transaction": (col("transactions"), left_width),
        "identity": (col("identities"), right_width),
        "joined": (
            col("transactions") * col("identities"),
            left_width + right_width - 1,
        ),
    }
    shapes = [
        struct(
            lit(name).alias("table_name"),
            zeroifnull(F.sum(rows_per_key)).alias("row_count"),
            lit(column_count).alias("column_count"),
        )
        for name, (rows_per_key, column_count) in tables.items()
    ]
    counts_df = count_rows_per_key(
        transactions=transactions_df, identities=identities_df
    )
    return counts_df.agg(array(*shapes).alias("shapes")).select(inline_outer("shapes"))


def compute_coverage_by_product(
    transactions_df: DataFrame, identities_df: DataFrame
) -> DataFrame:
    """Aggregate row counts, frauds and amounts per product, split by whether the payment has an identity match."""
    payments_df = transactions_df.groupBy(
        KEY, expr(fill_string_sql("productcd")).alias("productcd")
    ).agg(
        count("*").alias("row_count"),
        count_if(col(LABEL) == 1).alias("frauds"),
        count_if(col(LABEL).isin(0, 1)).alias("settled"),
        F.sum(nanvl("transactionamt", lit(None))).alias("amount"),
    )
    identity_keys_df = (
        identities_df.select(KEY).distinct().withColumn("found", lit(True))
    )
    return (
        payments_df.join(identity_keys_df, KEY, "left")
        .groupBy("productcd", col("found").isNotNull().alias("has_identity"))
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("frauds").alias("frauds"),
            try_divide(F.sum("frauds"), F.sum("settled")).alias("fraud_rate"),
            zeroifnull(F.sum("amount")).alias("amount"),
        )
    )
