"""Helpers for file-based tables and for small tables of model and column metadata."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# Spark writes hundreds of columns several times faster as ORC than as Parquet.
WIDE_FORMAT = "orc"


def table_path(folder: str, name: str, file_format: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{file_format}"


def is_table_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read the table ``name`` from ``folder``, stored as a single Parquet file or a folder of part files."""
    return spark.read.load(table_path(folder, name), "parquet", schema)


def write_table(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``rows`` as a new Parquet table ``name`` in ``folder`` and read it back."""
    rows.write.parquet(table_path(folder, name))
    return read_table(rows.sparkSession, folder, name, rows.schema)


def write_wide_table(
    rows: DataFrame,
    folder: str,
    name: str,
    partition_by: str | None = None,
    **options: str,
) -> DataFrame:
    """Like :func:`write_table`, but use ``WIDE_FORMAT``, which suits tables with hundreds of columns."""
    path = table_path(folder, name, WIDE_FORMAT)
    rows.write.save(path, WIDE_FORMAT, partitionBy=partition_by, **options)
    return rows.sparkSession.read.load(path, WIDE_FORMAT, rows.schema, **options)


def create_file_stream_reader(spark: SparkSession, schema: str) -> DataStreamReader:
    """Create a stream reader that picks up new files under a folder regardless of modification time.

    By default Spark skips files over a week older than the newest one, which can drop moved or restored files.
    """
    return spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="3650000d"
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_at_most(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``ValueError`` rather than truncating if there are more than ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"Expected at most {limit} {description}.")
    return collected
