"""Manifest-based sets of custom-format files that tasks read and write directly.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits only one
attempt's rows to the manifest, and readers open only the files listed there. Orphaned files from a
lost executor are therefore never read, and nothing needs to be renamed or deleted.
"""

import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from riskloom.sources.files import Folder
from riskloom.sources.tables import read_table, write_table

_MANIFEST = "manifest"


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to a PyArrow filesystem and path. Hadoop leaves paths unescaped and uses ``s3a`` for S3."""
    return FileSystem.from_uri(quote(uri, safe=":/@").replace("s3a://", "s3://", 1))


def create_fileset(spark: SparkSession, path: str) -> str:
    """Create the folder for a new fileset and return its URI. Raise if it already has a committed manifest."""
    folder = Folder(spark, path)
    if folder.has(f"{_MANIFEST}.parquet"):
        raise FileExistsError(f"{path} already holds a manifest.")
    folder.create()
    return folder.uri()


def create_file(folder_uri: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a uniquely named file in a fileset's folder and return its name and output stream."""
    filename = f"{uuid.uuid4().hex}{suffix}"
    fs, path = _resolve_uri(f"{folder_uri}/{filename}")
    return filename, fs.open_output_stream(path, compression=None, buffer_size=2**20)


def open_file(uri: str) -> pa.NativeFile:
    fs, path = _resolve_uri(uri)
    return fs.open_input_file(path)


def commit_fileset(files_df: DataFrame, path: str) -> DataFrame:
    """Write the file metadata as the fileset's manifest and read it back. Each row must include the file's ``name``."""
    write_table(files_df, path, _MANIFEST)
    return read_manifest(files_df.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per file, with its ``uri`` resolved against the fileset's current location."""
    uri = concat(lit(f"{Folder(spark, path).uri()}/"), "name")
    return read_table(spark, path, _MANIFEST).withColumn("uri", uri)


def repartition_by_file(files_df: DataFrame) -> DataFrame:
    """Repartition to as many partitions as files, since Spark would put all the tiny manifest rows in one task."""
    return files_df.repartition(max(1, files_df.count()))
