"""Key and label validation for raw inputs, and reconciliation against topic events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline_outer,
    lit,
    struct,
    when,
)

from riskloom.functions.sql import quote
from riskloom.operators.joins import count_rows_per_key
from riskloom.operators.labels import has_valid_label
from riskloom.schema import KEY


def _hash_row(df: DataFrame) -> Column:
    """Compute a 64-bit row hash. ``xxhash64`` skips nulls, so each column's null indicator is hashed too."""
    return expr(
        "xxhash64("
        + ", ".join(f"{quote(name)} IS NULL, {quote(name)}" for name in df.columns)
        + ")"
    )


def find_key_violations(transactions: DataFrame, identities: DataFrame) -> DataFrame:
    """Return one ``(table_name, transactionid, problem, row_count)`` row per payment and violation.

    In either table, a duplicate key is ``repeated`` if its rows are identical and ``conflicting`` if they
    differ. A label other than 0 or 1 is reported as ``bad_label``, and an orphaned identity row as
    ``no_transaction``. Only keys and row hashes are shuffled, in a single shuffle.
    """

    def select_row_hashes(
        df: DataFrame, is_transaction: bool, has_invalid_label: Column
    ) -> DataFrame:
        columns = KEY, lit(is_transaction), _hash_row(df), has_invalid_label
        return df.select(*columns).toDF(KEY, "is_transaction", "digest", "bad_label")

    def classify_duplicates(in_table: Column) -> Column:
        row_hash = when(in_table, col("digest"))
        return when(F.min(row_hash) != F.max(row_hash), "conflicting").when(
            count(row_hash) > 1, "repeated"
        )

    def build_violation(
        table_name: str, in_table: Column, violation_type: Column
    ) -> Column:
        row_count = count_if(in_table).alias("row_count")
        return struct(
            lit(table_name).alias("table_name"),
            violation_type.alias("problem"),
            row_count,
        )

    in_transactions = col("is_transaction")
    in_identities = ~col("is_transaction")
    violations = array(
        build_violation(
            "transaction", in_transactions, classify_duplicates(in_transactions)
        ),
        build_violation(
            "transaction", in_transactions, when(bool_or("bad_label"), "bad_label")
        ),
        build_violation("identity", in_identities, classify_duplicates(in_identities)),
        build_violation(
            "identity", in_identities, when(~bool_or(in_transactions), "no_transaction")
        ),
    )
    return (
        select_row_hashes(transactions, True, ~coalesce(has_valid_label(), lit(False)))
        .unionByName(select_row_hashes(identities, False, lit(False)))
        .groupBy(KEY)
        .agg(violations.alias("findings"))
        .select(KEY, inline_outer("findings"))
        .filter(col("problem").isNotNull())
        .select("table_name", KEY, "problem", "row_count")
    )


def find_delivery_mismatches(
    transactions: DataFrame, identities: DataFrame, events: DataFrame
) -> DataFrame:
    """Return payments whose event count differs from their row count in the joined inputs."""
    counts = count_rows_per_key(
        transactions=transactions, identities=identities, event_count=events
    )
    expected = col("transactions") * col("identities")
    received = col("event_count")
    status = (
        when(received == 0, "lost")
        .when(expected == 0, "unknown")
        .when(received < expected, "short")
        .otherwise("repeated")
    )
    mismatches = counts.filter(expected != received)
    return mismatches.select(
        KEY, expected.alias("expected_rows"), received, status.alias("status")
    )
