"""Queries for CSV ingestion and table schema management."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.functions.missing import filled_fields
from riskloom.jobs.ingest import FILE_NAME, Feed, inspect_feed, load_feed, merge_feeds
from riskloom.model.training import pruned_inputs
from riskloom.operators.columnwise import union_all
from riskloom.operators.conforming import (
    conform,
    count_cast_losses,
    compute_integer_checksums,
)
from riskloom.operators.csv_lines import audit_files
from riskloom.plans.dataset import Dataset
from riskloom.runtime import (
    map_concurrently,
    make_unique_path,
    run_concurrently,
    spread,
)
from riskloom.schema import FEED_SCHEMAS, KEY, LABEL, MERGED_SCHEMA, TRANSACTION_SCHEMA
from riskloom.sources.csv_files import unpack_feed, write_csv
from riskloom.sources.footers import stored_null_counts
from riskloom.sources.manifests import (
    FINAL_STAGE,
    RAW_STAGE,
    collect_manifest_entries,
    read_manifest,
    write_manifests,
)
from riskloom.sources.sinks import FolderTable
from riskloom.sources.tables import (
    WIDE_FORMAT,
    create_small_dataframe,
    table_path,
    write_wide_table,
)


def inspect_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each CSV feed, reporting its inferred types, dimensions and sparse columns."""
    dataset = Dataset(spark, data_dir)
    feeds = dataset.csv_feeds()
    reports = map_concurrently(
        spark, lambda feed: inspect_feed(spark, feeds[feed]), feeds
    )
    profile_df = union_all(
        report_df.withColumn("feed", lit(feed)) for feed, report_df in reports.items()
    )
    delivered_feeds_df = (
        dataset.csv_lines().filter(col("line_no") == 0).select("feed").distinct()
    )
    return profile_df.join(delivered_feeds_df, "feed")


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid lines in each CSV file, and the invalid lines by rejection reason."""
    lines_df = spread(Dataset(spark, data_dir).csv_lines())
    return union_all(
        audit_files(lines_df.filter(col("feed") == feed), schema)
        for feed, schema in FEED_SCHEMAS.items()
    )


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the transaction files into a typed table, quarantine malformed lines, and return the main columns."""
    folder = make_unique_path(spark, "csv-scan")
    path = unpack_feed(Dataset(spark, data_dir).csv_lines(), "transaction", folder)
    typed_df = load_feed(
        spark,
        Feed(path, types=TRANSACTION_SCHEMA),
        FolderTable(spark, f"{folder}/rejects"),
        folder,
    )
    output_cols = (
        KEY,
        LABEL,
        "transactiondt",
        "transactionamt",
        "card1",
        "addr1",
        "p_emaildomain",
    )
    return typed_df.select(
        col(FILE_NAME).alias("file_name"),
        *output_cols,
        filled_fields(TRANSACTION_SCHEMA),
    )


def merge_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the identity and transaction files into one CSV dataset and return its main columns."""
    feeds = Dataset(spark, data_dir).csv_feeds()
    merged_df = merge_feeds(
        spark,
        feeds["identity"],
        feeds["transaction"],
        f"{make_unique_path(spark, 'merge')}/merged",
    )
    output_cols = (
        KEY,
        LABEL,
        "transactiondt",
        "transactionamt",
        "p_emaildomain",
        "id_02",
        "deviceinfo",
    )
    summary_df = merged_df.select(*output_cols, filled_fields(merged_df.columns))
    return conform(
        summary_df,
        {name: MERGED_SCHEMA[name] for name in output_cols} | {"filled_fields": "int"},
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the training identity rows as CSV and return the data read back from the files."""
    return write_csv(
        spread(Dataset(spark, data_dir).table("train_identity")),
        make_unique_path(spark, "csv-export"),
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the training transactions with the manifest schema and report the values lost to failed casts."""
    dataset = Dataset(spark, data_dir)
    folder = make_unique_path(spark, "conform")
    name = "train_transaction"
    entries = collect_manifest_entries(dataset.table("schema_manifest"))
    target_schema = {column: spark_type for column, _, spark_type in entries}
    conformed_df = write_wide_table(
        conform(spread(dataset.table(name)), target_schema), folder, name
    )
    tables = [
        (dataset.path(name), "parquet"),
        (table_path(folder, name, WIDE_FORMAT), WIDE_FORMAT),
    ]
    null_counts = run_concurrently(
        spark, [partial(stored_null_counts, spark, *table) for table in tables]
    )
    return (
        create_small_dataframe(
            spark, entries, "column_name string, column_no int, spark_type string"
        )
        .join(count_cast_losses(*null_counts), "column_name")
        .join(compute_integer_checksums(conformed_df), "column_name", "left")
    )


def export_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the schema manifests for events and the prediction table, and return their entries."""
    folder = make_unique_path(spark, "manifests")
    transaction_df, identity_df = pruned_inputs(
        spark, *Dataset(spark, data_dir).training_paths()
    )
    write_manifests(spark, dict(transaction_df.dtypes + identity_df.dtypes), folder)
    entries = [
        (stage, name, data_type, position)
        for stage in (RAW_STAGE, FINAL_STAGE)
        for position, (name, data_type) in enumerate(
            read_manifest(spark, folder, stage).items()
        )
    ]
    return create_small_dataframe(
        spark,
        entries,
        "stage string, column_name string, data_type string, column_no int",
    )
