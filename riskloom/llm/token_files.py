"""Read and write token ids as seekable Zstandard files, with per-document decompression.

Files follow Zstandard's published seekable format, so ``zstd -d`` decompresses them to plain
little-endian 32-bit ids. Each file contains, in order:

* one independent frame per document, sorted by ascending ``doc_id``;
* a skippable frame with the document ids, as little-endian 64-bit integers;
* the seek table: each frame's compressed size, decompressed size and content checksum.
"""

import struct
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.llm import filesets
from riskloom.llm.arrays import lengths_to_offsets
from riskloom.llm.corpus import documents, select_exact_columns
from riskloom.llm.tasks import map_rows, scratch_tables
from riskloom.llm.tokenizer import ID_TYPE, broadcast_definition, token_batches
from riskloom.operators.running import with_running_totals
from riskloom.shipping import Batches, map_batches
from riskloom.sources.tables import collect_at_most

MAX_FILES = 1_000_000

# Seekable format constants and layouts. The index frame's magic number is in the user-defined range.
_INDEX_MAGIC = 0x184D2A50
_SEEK_TABLE_MAGIC = 0x184D2A5E
_FOOTER_MAGIC = 0x8F92EAB1
_HAS_CHECKSUMS = 0x80
_SKIPPABLE_HEADER = struct.Struct("<II")
_FOOTER = struct.Struct("<IBI")
_SEEK_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")]
)

_MANIFEST_SCHEMA = (
    "name string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"
)
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def _checksum(content: bytes) -> int:
    return xxhash.xxh64_intdigest(content) & 0xFFFFFFFF


def _build_skippable_frame(magic: int, content: bytes) -> bytes:
    return _SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _write_file(
    folder_uri: str, file_bytes: int, level: int, docs: Iterator[tuple[int, bytes]]
) -> dict:
    """Write documents to a new file until it reaches ``file_bytes``, and return its manifest entry."""
    compressor = zstandard.ZstdCompressor(level)
    doc_ids = []
    entries = []
    bytes_written = 0
    name, file = filesets.create_file(folder_uri, ".tokens.zst")
    with file:
        for doc_id, ids in docs:
            frame = compressor.compress(ids)
            doc_ids.append(doc_id)
            entries.append((len(frame), len(ids), _checksum(ids)))
            bytes_written += file.write(frame)
            if bytes_written >= file_bytes:
                break
        index_frame = _build_skippable_frame(
            _INDEX_MAGIC, np.array(doc_ids, "<i8").tobytes()
        )
        seek_table = np.array(
            [*entries, (len(index_frame), 0, _checksum(b""))], _SEEK_ENTRY_DTYPE
        )
        footer = _FOOTER.pack(len(seek_table), _HAS_CHECKSUMS, _FOOTER_MAGIC)
        file.write(
            index_frame
            + _build_skippable_frame(_SEEK_TABLE_MAGIC, seek_table.tobytes() + footer)
        )
    n_tokens = int(seek_table["size"].sum(dtype=np.int64)) // ID_TYPE.itemsize
    return dict(
        name=name,
        first_doc_id=doc_ids[0],
        last_doc_id=doc_ids[-1],
        n_docs=len(doc_ids),
        n_tokens=n_tokens,
    )


def _write_files(
    write: Callable[[Iterator], dict],
    definition: Broadcast,
    end_id: int,
    batches: Batches,
) -> Batches:
    tokens = token_batches(definition, end_id, batches)
    docs = chain.from_iterable(
        zip(batch["doc_id"].to_pylist(), batch["ids"].to_numpy(False))
        for batch in tokens
    )
    for first_doc in docs:
        yield pa.RecordBatch.from_pylist([write(chain([first_doc], docs))])


class TokenFile:
    """Random-access reader for an open token file. Only the seek table and index are read up front."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._decompressor = zstandard.ZstdDecompressor()
        table_end = file.size() - _FOOTER.size
        n_frames, flags, magic = _FOOTER.unpack(file.read_at(_FOOTER.size, table_end))
        if (flags, magic) != (_HAS_CHECKSUMS, _FOOTER_MAGIC):
            raise ValueError("The token file is cut short, or has no seek table.")
        table_bytes = n_frames * _SEEK_ENTRY_DTYPE.itemsize
        self._entries = np.frombuffer(
            file.read_at(table_bytes, table_end - table_bytes), _SEEK_ENTRY_DTYPE
        )
        self._frame_starts = lengths_to_offsets(self._entries["compressed"]).tolist()
        self.token_starts = (
            lengths_to_offsets(self._entries["size"]) // ID_TYPE.itemsize
        ).tolist()
        self.doc_ids = np.frombuffer(
            self._frame(n_frames - 1), "<i8", offset=_SKIPPABLE_HEADER.size
        )

    def _frame(self, index: int) -> bytes:
        start, end = self._frame_starts[index : index + 2]
        return self._file.read_at(end - start, start)

    def place_of(self, doc_id: int) -> int | None:
        index = int(np.searchsorted(self.doc_ids, doc_id))
        return (
            index
            if index < len(self.doc_ids) and self.doc_ids[index] == doc_id
            else None
        )

    def ids(self, index: int) -> bytes:
        """Return the token ids of the document at ``index``, verified against the seek table checksum."""
        content = self._decompressor.decompress(self._frame(index))
        if _checksum(content) != self._entries["checksum"][index]:
            raise ValueError(
                f"The ids of document {self.doc_ids[index]} do not match their checksum."
            )
        return content

    def row(self, index: int, file_start: int) -> tuple[int, int, int, bytes]:
        start, end = self.token_starts[index : index + 2]
        return (
            int(self.doc_ids[index]),
            file_start + start,
            end - start,
            self.ids(index),
        )


def write_token_files(
    df: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    file_bytes: int = 256 * 2**20,
    level: int = 1,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and write them by ascending ``doc_id``. Returns the manifest.

    Null or empty text produces only ``end_id``, and documents never span files. An empty table produces an
    empty manifest. See :mod:`riskloom.llm.corpus` for the handling of null and duplicate ids and extra columns.
    """
    spark = df.sparkSession
    write_file = partial(
        _write_file, filesets.create_fileset(spark, folder), file_bytes, level
    )
    write_partition = partial(
        _write_files, write_file, broadcast_definition(spark, tokenizer_file), end_id
    )
    sorted_docs = (
        documents(df).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    with scratch_tables(spark, "token-files") as materializer:
        files = materializer(
            map_batches(sorted_docs, write_partition, _MANIFEST_SCHEMA)
        )
        totals = with_running_totals(
            files, [], [col("first_doc_id")], end=col("n_tokens")
        )
        return filesets.commit_fileset(
            totals.withColumn("start", col("end") - col("n_tokens")).drop("end"), folder
        )


def _read_all_documents(files: Iterator[dict]) -> Iterator[tuple]:
    for entry in files:
        with filesets.open_file(entry["uri"]) as file:
            reader = TokenFile(file)
            yield from (
                reader.row(index, entry["start"])
                for index in range(len(reader.doc_ids))
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all documents as ``doc_id``, ``start`` (the global token offset), ``n_tokens`` and ``ids``."""
    return map_rows(
        filesets.repartition_by_file(filesets.read_manifest(spark, folder)),
        _read_all_documents,
        _DOCUMENT_SCHEMA,
    )


def _read_requested_documents(
    files: Broadcast, wanted: Iterator[dict]
) -> Iterator[tuple]:
    last_ids = np.array([last_doc_id for last_doc_id, _, _ in files.value], np.int64)
    for file_idx, doc_ids in groupby(
        map(itemgetter("doc_id"), wanted), last_ids.searchsorted
    ):
        if file_idx < len(last_ids):
            _, uri, start = files.value[file_idx]
            with filesets.open_file(uri) as file:
                reader = TokenFile(file)
                yield from (
                    reader.row(index, start)
                    for index in map(reader.place_of, doc_ids)
                    if index is not None
                )


def read_documents(wanted: DataFrame, folder: str) -> DataFrame:
    """Like :func:`read_token_files`, but read only each distinct ``doc_id`` in ``wanted``. Missing ids are skipped."""
    spark = wanted.sparkSession
    manifest = filesets.read_manifest(spark, folder).select(
        "last_doc_id", "uri", "start"
    )
    files = spark.sparkContext.broadcast(
        sorted(map(tuple, collect_at_most(manifest, MAX_FILES, "token files")))
    )
    doc_ids = (
        select_exact_columns(wanted, "doc_id")
        .dropna()
        .distinct()
        .repartitionByRange("doc_id")
    )
    return map_rows(
        doc_ids.sortWithinPartitions("doc_id"),
        partial(_read_requested_documents, files),
        _DOCUMENT_SCHEMA,
    )
