"""Read and write CSV files with a header, comma delimiters, quotes escaped by doubling and literal backslashes."""

import csv
import uuid

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    replace,
    struct,
    to_csv,
    url_decode,
    when,
)

from riskloom.functions.missing import nan_as_null_sql
from riskloom.functions.sql import to_ddl, quote
from riskloom.runtime import spread
from riskloom.schema import FEED_SCHEMAS, SchemaDict
from riskloom.sources.files import Folder
from riskloom.sources.tables import collect_at_most, create_small_dataframe

DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# A line never contains a newline, so using it as the delimiter and comment character keeps each
# line as a single raw field, while Spark still handles the header of every file.
_RAW_LINE_OPTIONS = {
    "header": "true",
    "sep": "\n",
    "comment": "\n",
    "quote": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV files are not splittable, so keep each exported file small enough for one task.
_ROWS_PER_FILE = 250_000

_EXPORT_MARKER_FILE = "_export.json"


def _resolve_multiline(spark: SparkSession, path: str, multiline: bool | None) -> bool:
    """Return ``multiline`` if set, else the value in the export marker. Other files are assumed to be splittable."""
    if multiline is not None:
        return multiline
    folder = Folder(spark, path)
    return (
        folder.exists()
        and folder.has(_EXPORT_MARKER_FILE)
        and folder.read_json(_EXPORT_MARKER_FILE)["multiline"]
    )


def _create_reader(spark: SparkSession, path: str, multiline: bool) -> DataFrameReader:
    reader = spark.read.options(**DIALECT, header=True, enforceSchema=False)
    if not multiline:
        return reader
    first_line = spark.read.text(path, lineSep="\n").first()
    return reader.options(
        multiLine=True,
        lineSep="\r\n" if first_line and first_line.value.endswith("\r") else "\n",
    )


def read_csv(
    spark: SparkSession,
    path: str,
    schema: SchemaDict | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read well-formed CSV files with ``schema``, or with inferred types and lowercased header names.

    Files are split across tasks unless ``multiline`` allows fields to span lines. A malformed
    record raises an error; :func:`riskloom.jobs.ingest.load_feed` quarantines such records instead.
    """
    reader = _create_reader(
        spark, path, _resolve_multiline(spark, path, multiline)
    ).option("mode", "FAILFAST")
    if schema:
        return reader.csv(path, schema=to_ddl(schema))
    df = reader.csv(path, inferSchema=True)
    return df.toDF(*[name.lower() for name in df.columns])


def write_csv(df: DataFrame, path: str, multiline: bool = True) -> DataFrame:
    """Export ``df`` as UTF-8 CSV files to the folder ``path``, replacing any previous export, and read them back.

    Nulls, NaNs and empty strings become empty fields; all other values round-trip unchanged. Pass
    ``multiline=False`` if no string contains a line break, so that readers can split the files.

    The target must be missing, empty or a previous export. Files are staged in a sibling folder
    and renamed into place, so a failed export leaves the target unchanged. Nothing is deleted:
    the previous export is moved to the sibling folder ``_replaced``.
    """
    spark, schema = df.sparkSession, dict(df.dtypes)
    target = Folder(spark, path)
    parent_path, _, name = target.uri().rpartition("/")
    parent = Folder(spark, parent_path)
    run_id = uuid.uuid4().hex
    if parent.has(name) and not (
        target.exists() and (target.has(_EXPORT_MARKER_FILE) or not target.count("*"))
    ):
        raise FileExistsError(
            f"{path} holds something other than a CSV export, which is not replaced."
        )

    staging = Folder(spark, f"{parent_path}/_attempt-{run_id}")
    export_df = df.selectExpr(
        *[
            f"{nan_as_null_sql(*column)} AS {quote(column[0])}"
            for column in schema.items()
        ]
    )
    options = {
        "header": True,
        "lineSep": "\n",
        "emptyValue": "",
        "maxRecordsPerFile": _ROWS_PER_FILE,
    }
    export_df.write.options(**DIALECT, **options).csv(staging.path)
    staging.write_json(_EXPORT_MARKER_FILE, {"multiline": multiline})
    if parent.has(name):
        parent.rename(name, f"_replaced/{name}-{run_id}")
    parent.rename(f"_attempt-{run_id}", name)
    return read_csv(spark, path, schema)


def read_lines(
    spark: SparkSession, path: str, multiline: bool | None = None
) -> tuple[list[str], DataFrame]:
    """Return the column names from a feed's header and its ``(file_name, line_text)`` rows.

    Headers and blank lines are skipped. A file with a mismatched header fails the job that reads it.
    Part files take their file name from their ``file_name=...`` partition folder. With
    ``multiline``, line breaks inside quoted fields do not end a record.
    """
    first_line = spark.read.text(path).first()
    if first_line is None:
        raise ValueError(f"{path} holds no CSV header.")
    header = first_line.value.removeprefix("\N{BYTE ORDER MARK}")
    columns = next(csv.reader([header]))
    partition_schema = {"file_name": "string"} if "file_name" in first_line else {}
    escaped_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    file_name = col("file_name") if partition_schema else url_decode(escaped_name)

    if _resolve_multiline(spark, path, multiline):
        schema = to_ddl(
            dict.fromkeys([*columns, "_misfit"], "string") | partition_schema
        )
        lines_df = _create_reader(spark, path, True).csv(
            path, schema=schema, columnNameOfCorruptRecord="_misfit"
        )
        text = coalesce("_misfit", to_csv(struct(*map(quote, columns)), DIALECT))
    else:
        reader = spark.read.options(**_RAW_LINE_OPTIONS, enforceSchema=False)
        lines_df = reader.csv(
            path, schema=to_ddl({header: "string"} | partition_schema)
        )
        text = col(quote(header))
    return columns, lines_df.select(
        file_name.alias("file_name"), text.alias("line_text")
    )


def unpack_feed(archive: DataFrame, feed: str, folder: str) -> str:
    """Extract one feed from a line archive to CSV files under ``folder`` and return their path.

    The archive has a ``(feed, file_name, line_no, line_text)`` row per line. Each task writes its
    rows to a part file with its own header, so no single task has to process a whole file.
    """
    path = f"{folder}/{feed}"
    is_header = col("line_no") == 0
    in_feed = col("feed") == feed
    headers = collect_at_most(
        archive.filter(in_feed & is_header).select("line_text").distinct(),
        1,
        f"{feed} header",
    )
    if not headers:
        header_schema = to_ddl({",".join(FEED_SCHEMAS[feed]): "string"})
        create_small_dataframe(archive.sparkSession, [], header_schema).write.options(
            **_RAW_LINE_OPTIONS
        ).csv(path)
        return path
    # Keep the header row as a blank line so that header-only files are still written.
    text = when(is_header, "").otherwise(col("line_text")).alias(headers[0].line_text)
    lines_df = spread(archive).filter(in_feed).select("file_name", text)
    lines_df.write.options(**_RAW_LINE_OPTIONS).partitionBy("file_name").csv(path)
    return path
