"""Columnar reads of wide intermediate tables in Python tasks.

Scanning hundreds of columns converts them to rows and then back to columns for Arrow. That costs
several times more than processing the columns, so Spark distributes the files and the tasks decode them.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import orc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from riskloom.runtime import session_settings
from riskloom.schema import FLOAT_TYPES, INTEGER_TYPES, SchemaDict
from riskloom.shipping import Batches, map_batches
from riskloom.sources.files import Folder
from riskloom.sources.tables import WIDE_FORMAT, write_wide_table

# A task decodes one file at a time, so this bounds its memory.
_WRITE_OPTIONS = {"maxRecordsPerFile": str(2**15)}
_MAX_FILE_BYTES = 64 * 2**20
# Below this size, a regular scan is faster than starting Python workers.
_MIN_TABLE_BYTES = 16 * 2**20
# The types that Arrow reads and converts exactly as Spark does.
_PRIMITIVE_TYPES = {*INTEGER_TYPES, *FLOAT_TYPES, "string"}
# Reading a row accesses every column vector. Hundreds of vectors fit in the CPU cache only with small batches.
_SMALL_BATCH_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "120"}
_FILE_PATH = re.compile(
    rf"(?P<folder>.+)/(?P<table>\w+\.{WIDE_FORMAT})/(?P<flag>\w+)=(?:true|false)/[^/]+"
)


def write_columnar(
    df: DataFrame, folder: str, name: str, partition_col: str
) -> DataFrame:
    """Write bounded-size files with :func:`write_wide_table`, partitioned by the boolean ``partition_col``."""
    with session_settings(df.sparkSession, _SMALL_BATCH_CONF):
        return write_wide_table(
            df,
            Folder(df.sparkSession, folder).uri(),
            name,
            partition_col,
            **_WRITE_OPTIONS,
        )


def _decode_orc_files(names: Sequence[str], files: Batches) -> Batches:
    for batch in files:
        for content, *computed in zip(*batch.columns):
            table = (
                orc.ORCFile(pa.BufferReader(content.as_buffer()))
                .read(names)
                .select(names)
            )
            columns = [
                column for structs in computed for column in structs.values.flatten()
            ] + table.columns
            yield from pa.table(
                columns, [f"_{i}" for i in range(len(columns))]
            ).combine_chunks().to_batches()


@dataclass(frozen=True)
class StoredColumns:
    """A table's ``rows`` and the underlying ``files`` that contain exactly those rows."""

    rows: DataFrame
    files: DataFrame
    file_count: int
    names: list[str]

    def _files_with(self, computed: Sequence[Column]) -> DataFrame:
        """Join each file's content with an array of its rows' ``computed`` values, in file order."""
        metadata = self.rows.metadataColumn("_metadata")
        row = struct(
            metadata.file_block_start,
            monotonically_increasing_id(),
            struct(*computed).alias("computed"),
        )
        rows_df = self.rows.select(
            metadata.file_path.alias("file"), row.alias("row")
        ).repartition(self.file_count, "file")
        computed_df = rows_df.groupBy("file").agg(
            sort_array(collect_list("row")).computed.alias("computed")
        )
        content_df = self.files.select(
            self.files.metadataColumn("_metadata").file_path.alias("file"), "content"
        )
        content_df = content_df.repartition(self.file_count, "file")
        return content_df.join(computed_df.hint("shuffle_hash"), "file", "left").drop(
            "file"
        )

    def map_batches(
        self, func: Callable[[Batches], Batches], schema: str, *computed: Column
    ) -> DataFrame:
        """Apply ``func`` to all rows in batches, with the ``computed`` columns followed by the stored columns."""
        decode = partial(_decode_orc_files, self.names)
        files = self._files_with(computed) if computed else self.files.select("content")
        return map_batches(files, lambda batches: func(decode(batches)), schema)


def find_stored_columns(df: DataFrame, schema: SchemaDict) -> StoredColumns | None:
    """Locate the ``schema`` columns if ``df`` is a large :func:`write_columnar` table or one of its partitions.

    Return None if ``df`` was filtered or transformed in any other way, since no files contain exactly its rows.
    """
    spark, dtypes = df.sparkSession, dict(df.dtypes)
    is_supported = schema.items() <= dtypes.items() and _PRIMITIVE_TYPES.issuperset(
        schema.values()
    )
    paths = (
        df.inputFiles()
        if schema and is_supported and "boolean" in dtypes.values()
        else []
    )
    path_match = _FILE_PATH.fullmatch(unquote(paths[0])) if paths else None
    if not path_match or dtypes.get(path_match["flag"]) != "boolean":
        return None
    root = f"{Folder(spark, path_match['folder']).uri()}/{path_match['table']}"
    flag = path_match["flag"]
    table = spark.read.load(root, WIDE_FORMAT, df.schema, **_WRITE_OPTIONS)
    candidates = {
        "/": table,
        f"/{flag}=true/": table.filter(col(flag)),
        f"/{flag}=false/": table.filter(~col(flag)),
    }
    for subfolder, candidate_df in candidates.items():
        if any(subfolder in path for path in paths) and df.sameSemantics(candidate_df):
            files = spark.read.load(
                root + subfolder, "binaryFile", recursiveFileLookup=True
            )
            file_count, total_bytes, max_bytes = files.agg(
                count("*"), F.sum("length"), F.max("length")
            ).first()
            if total_bytes >= _MIN_TABLE_BYTES and max_bytes <= _MAX_FILE_BYTES:
                return StoredColumns(df, files, file_count, list(schema))
    return None
