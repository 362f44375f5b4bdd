"""Ingest CSV deliveries, which may contain malformed lines."""

from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from riskloom.functions.sql import quote
from riskloom.operators.conforming import conform
from riskloom.operators.csv_lines import (
    BLANK,
    infer_columns,
    infer_types,
    split_lines,
    parse_lines,
)
from riskloom.operators.messages import nullify_non_finite
from riskloom.operators.skew import skew_aware_join
from riskloom.runtime import run_concurrently, scratch_dir
from riskloom.schema import KEY, SchemaDict, find_column, normalize_column_case
from riskloom.sources.csv_files import read_lines, write_csv
from riskloom.sources.files import compute_delivery_id
from riskloom.sources.sinks import AppendTable, FolderTable
from riskloom.sources.tables import write_wide_table

FILE_NAME = "_file_name"


@dataclass(frozen=True)
class Feed:
    """A set of CSV files with a header row.

    ``key`` and the columns in ``types`` are matched case-insensitively; the latter are renamed to
    their declared names. Set ``multiline`` if fields may span lines, which limits reads to one task per file.
    """

    path: str
    key: str = KEY
    types: SchemaDict = field(default_factory=dict)
    multiline: bool | None = None


def inspect_feed(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> DataFrame:
    """Return the inferred type, row count, null count and sparsity of each column in a feed."""
    columns, lines = read_lines(spark, path, multiline)
    return infer_columns(lines, columns)


def load_feed(
    spark: SparkSession, feed: Feed, rejects: AppendTable, staging_dir: str
) -> DataFrame:
    """Parse a feed once into a table in ``staging_dir`` and return the valid rows with their ``_file_name``.

    A value that cannot be cast to its declared type becomes null, and the row is kept. The key is
    parsed as an integer, and undeclared columns remain strings. Malformed lines are appended to
    ``rejects`` idempotently, so reloading the same files does not duplicate them.
    """
    header, lines = read_lines(spark, feed.path, feed.multiline)
    columns = normalize_column_case(header, feed.types)
    key = find_column(columns, feed.key)
    if not key:
        raise ValueError(f"The header of {feed.path} has no column {feed.key}.")
    schema = {name: feed.types.get(name, "string") for name in columns} | {
        key: "bigint"
    }
    parsed = parse_lines(split_lines(lines, columns, key), schema)
    staged = write_wide_table(
        parsed.withColumn("_sound", isnull("_reason")),
        staging_dir,
        "lines",
        partition_by="_sound",
    )

    malformed = staged.filter(f"NOT _sound AND _reason != '{BLANK}'").select(
        FILE_NAME, "_reason", "_line"
    )
    malformed = malformed.toDF("file_name", "reason", "line_text")
    rejects.create_if_missing(dict(malformed.dtypes))
    rejects.append(malformed, compute_delivery_id(spark, feed.path))
    return staged.filter("_sound").selectExpr(FILE_NAME, *map(quote, schema))


def load_typed_feed(
    spark: SparkSession, feed: Feed, rejects: AppendTable, staging_dir: str
) -> DataFrame:
    """Load a feed with :func:`load_feed`, infer undeclared types and replace non-finite numbers with null.

    Training, publishing and batch scoring all read CSV this way, so they parse payments consistently.
    """
    df = load_feed(spark, feed, rejects, staging_dir).drop(FILE_NAME)
    undeclared_columns = [
        name
        for name, data_type in df.dtypes
        if data_type == "string" and name not in feed.types
    ]
    return nullify_non_finite(
        conform(df, dict(df.dtypes) | infer_types(df, undeclared_columns))
    )


def merge_feeds(
    spark: SparkSession,
    identity_path: str,
    transaction_path: str,
    output_path: str,
    join_column: str = KEY,
    rejects_path: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Inner-join two CSV feeds into one CSV dataset, overwriting any existing output, and return it.

    The output has the join key, the identity columns, then the transaction columns, with their header names.
    Fields pass through as strings to avoid lossy casts. Malformed lines are written to ``rejects_path``,
    which defaults to a sibling directory of the output.
    """
    rejects_path = rejects_path or f"{output_path.rstrip('/')}_rejects"
    with scratch_dir(spark, "merge") as staging_dir:

        def load(name: str, path: str) -> DataFrame:
            feed = Feed(path, join_column, multiline=multiline)
            rejects = FolderTable(spark, f"{rejects_path}/{name}")
            return load_feed(spark, feed, rejects, f"{staging_dir}/{name}").drop(
                FILE_NAME
            )

        loaders = [
            partial(load, "identity", identity_path),
            partial(load, "transaction", transaction_path),
        ]
        identities, transactions = run_concurrently(spark, loaders)
        join_key = find_column(identities.columns, join_column)
        return write_csv(
            skew_aware_join(identities, transactions, join_key), output_path, multiline
        )
