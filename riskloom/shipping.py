"""Distribute the riskloom package to executors for the few operations that run Python on them."""

import io
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime import make_unique_path
from riskloom.sources.files import Folder

Batches = Iterator[pa.RecordBatch]

_ARCHIVE = "riskloom.zip"


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_package(spark: SparkSession) -> None:
    """Distribute the package via the shared directory, once per application, so executors need not install it."""
    if any(path.endswith(f"/{_ARCHIVE}") for path in spark.sparkContext.listFiles):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for path, source in _iter_source_files(resources.files("riskloom"), "riskloom"):
            archive.writestr(path, source)
    package_dir = Folder(spark, make_unique_path(spark, "package"))
    package_dir.write_bytes(_ARCHIVE, zip_buffer.getvalue())
    spark.sparkContext.addPyFile(f"{package_dir.uri()}/{_ARCHIVE}")


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow record batches of each partition."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)
