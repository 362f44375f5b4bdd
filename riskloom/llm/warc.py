"""Read and write WARC 1.1 archives as a table of chunks, so tasks never hold a whole record in memory.

The chunk table has one row per ``record_id`` and ``chunk_no``, with at most ``chunk_bytes`` of the
payload in ``data``. Length and digests are cumulative, so a record's ``last`` row has the values
for the whole payload. :func:`chunk_pages` builds this table from pages, :func:`write_archives`
streams it into archives, and :func:`read_archives` streams it back.
"""

import gzip
import hashlib
import io
import zlib
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby, pairwise
from operator import itemgetter
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, nullif, struct

from riskloom.llm import filesets
from riskloom.llm.corpus import (
    MAX_BROADCAST_ROWS,
    deduplicate_by_key,
    select_exact_columns,
)
from riskloom.llm.expressions import byte_chunks
from riskloom.llm.groups import join_groups
from riskloom.llm.tasks import map_rows, scratch_tables
from riskloom.runtime import broadcast_if_small

CHUNK_BYTES = 64 * 1024
NO_URL = "about:blank"

_PAGE_URN = "urn:page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MAX_HEADER_BYTES = 2**20
_GZIP_MEMBER = 16 + zlib.MAX_WBITS

_CHUNK = "chunk_no int, last boolean, data binary, payload_bytes long, payload_sha1 string, payload_sha256 string"
_CHUNKS = (
    f"record_id string, record_type string, url string, refers_to string, {_CHUNK}"
)


def _digest_chunks(chunks: Iterable[bytes]) -> Iterator[tuple]:
    """Yield numbered chunks with the cumulative length and digests. An empty payload yields one chunk."""
    sha1 = hashlib.sha1()
    sha256 = hashlib.sha256()
    length = 0
    chunks = iter(chunks)
    for chunk_no, (data, next_data) in enumerate(
        pairwise(chain([next(chunks, b"")], chunks, [None]))
    ):
        sha1.update(data)
        sha256.update(data)
        length += len(data)
        yield chunk_no, next_data is None, data, length, b32encode(
            sha1.digest()
        ).decode(), sha256.hexdigest()


def _digest_pages(chunks: Iterator[dict]) -> Iterator[tuple]:
    for (page_id, url), page_chunks in groupby(chunks, itemgetter("page_id", "url")):
        for chunk in _digest_chunks(map(itemgetter("data"), page_chunks)):
            yield f"{_PAGE_URN}{page_id}", "response", url, None, *chunk


def chunk_pages(pages: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Build a chunk table from ``page_id``, ``url`` and ``html``, using the UTF-8 encoded HTML as the payload.

    Null ``html`` becomes an empty payload. Pages with a null id are dropped, and duplicate ids keep the
    row with the greatest ``html``. Other columns are ignored, and an empty table produces no chunks.
    """
    deduplicated = deduplicate_by_key(pages, "page_id", "html", "url")
    data = explode(byte_chunks(coalesce("html", lit("")).cast("binary"), chunk_bytes))
    return map_rows(
        deduplicated.select("page_id", "url", data.alias("data")),
        _digest_pages,
        _CHUNKS,
    )


def page_id_of(record_id: str) -> Column:
    """Extract the page id from a column of record ids generated by :func:`chunk_pages`."""
    return col(record_id).substr(len(_PAGE_URN) + 1, 20).try_cast("long")


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = [
        first_line,
        *[f"{name}: {value}" for name, value in fields.items()],
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _format_record_headers(record: dict, date: str, content_type: str) -> bytes:
    http = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": content_type, "Content-Length": record["payload_bytes"]},
    )
    fields = {
        "WARC-Type": "revisit" if record["refers_to"] else "response",
        "WARC-Record-ID": f"<{record['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(record["url"] or NO_URL, safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{record['payload_sha1']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http)
        + (0 if record["refers_to"] else record["payload_bytes"]),
    }
    if record["refers_to"]:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{record['refers_to']}>",
        }
    return _format_header("WARC/1.1", fields) + http


def _write_files(
    folder_uri: str, date: str, content_type: str, file_bytes: int, rows: Iterator[dict]
) -> Iterator[tuple]:
    """Write each record (a header row followed by its chunks) as a separate gzip member."""
    records = (record_rows for _, record_rows in groupby(rows, itemgetter("record_id")))
    for first_record in records:
        name, file = filesets.create_file(folder_uri, ".warc.gz")
        n_records = bytes_written = 0
        with file:
            for record in chain([first_record], records):
                compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_MEMBER)
                headers = _format_record_headers(next(record), date, content_type)
                for part in chain(
                    [headers], map(itemgetter("data"), record), [b"\r\n\r\n"]
                ):
                    bytes_written += file.write(compressor.compress(part))
                bytes_written += file.write(compressor.flush())
                n_records += 1
                if bytes_written >= file_bytes:
                    break
        yield name, n_records, bytes_written


def write_archives(
    chunks: DataFrame,
    folder: str,
    precedence: Column,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    content_type: str = "text/html; charset=utf-8",
    file_bytes: int = 2**30,
) -> DataFrame:
    """Write a chunk table as WARC archives, and return their manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the record with the greatest
    ``precedence``, then ``record_id``, is written as a response, and the rest as revisit records
    without a payload. Payloads are compared by length and SHA-256, since SHA-1 is not collision
    resistant. Existing revisit records remain revisits. A missing URL is written as ``about:blank``,
    and URL characters that are invalid in a header are percent-encoded.
    """
    spark = chunks.sparkSession
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write_files,
        filesets.create_fileset(spark, folder),
        date,
        content_type,
        file_bytes,
    )
    payload_key = ["payload_sha256", "payload_bytes"]
    with scratch_tables(spark, "warc") as materializer:
        ranked = chunks.filter("last").withColumn("rank", precedence)
        records = materializer(
            ranked.select(
                "record_id", "url", "refers_to", "payload_sha1", *payload_key, "rank"
            )
        )
        responses = (
            records.filter(col("payload_bytes") >= min_revisit_bytes)
            .groupBy(*payload_key)
            .agg(
                F.max(struct("rank", "record_id"))["record_id"].alias("response"),
                count("*").alias("count"),
            )
            .filter("count > 1")
        )
        refers_to = coalesce(nullif("response", "record_id"), "refers_to").alias(
            "refers_to"
        )
        headers = join_groups(
            records, responses, payload_key, ["record_id"], "left"
        ).select("record_id", "url", "payload_sha1", "payload_bytes", refers_to)
        revisits = broadcast_if_small(
            headers.filter("refers_to IS NOT NULL").select("record_id"),
            MAX_BROADCAST_ROWS,
        )
        data_rows = select_exact_columns(chunks, "record_id", "chunk_no", "data").join(
            revisits, "record_id", "left_anti"
        )
        header_rows = headers.withColumns({"chunk_no": lit(-1), "data": lit(b"")})
        sorted_rows = (
            header_rows.unionByName(data_rows, True)
            .repartition("record_id")
            .sortWithinPartitions("record_id", "chunk_no")
        )
        return filesets.commit_fileset(
            map_rows(sorted_rows, write, "name string, n_records long, n_bytes long"),
            folder,
        )


def _read_fields(stream: BinaryIO, max_bytes: int) -> tuple[dict[str, str], int]:
    """Read headers up to a blank line or ``max_bytes``. Returns the fields by lowercase name and the byte count."""
    fields, bytes_read = {}, 0
    while line := stream.readline(min(max_bytes, _MAX_HEADER_BYTES) - bytes_read):
        bytes_read += len(line)
        if line in (b"\r\n", b"\n"):
            break
        name, _, value = line.decode(errors="replace").partition(":")
        fields[name.lower()] = value.strip()
    return fields, bytes_read


def _read_chunks(stream: BinaryIO, length: int, chunk_bytes: int) -> Iterator[bytes]:
    while length:
        data = stream.read(min(length, chunk_bytes))
        if not data:
            raise EOFError("The archive ends inside a record.")
        length -= len(data)
        yield data


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[tuple]:
    fields, _ = _read_fields(stream, _MAX_HEADER_BYTES)
    record_type = fields["warc-type"]
    length = int(fields["content-length"])
    http, http_bytes = _read_fields(
        stream,
        length if fields.get("content-type", "").startswith("application/http") else 0,
    )
    record_id, refers_to = (
        fields.get(name, "").strip("<>") or None
        for name in ("warc-record-id", "warc-refers-to")
    )
    algorithm, _, digest = fields.get("warc-payload-digest", "").partition(":")
    declared_sha1 = (
        digest.upper() if algorithm.lower() == "sha1" and len(digest) == 32 else None
    )

    for chunk_no, is_last, data, size, sha1, sha256 in _digest_chunks(
        _read_chunks(stream, length - http_bytes, chunk_bytes)
    ):
        if record_type == "revisit":
            declared_length = http.get("content-length", "")
            size = int(declared_length) if declared_length.isdecimal() else None
            sha1 = declared_sha1
            sha256 = None
        elif is_last and declared_sha1 not in (None, sha1):
            raise ValueError(
                f"The payload of record {record_id} does not match its digest."
            )
        yield record_id, record_type, fields.get(
            "warc-target-uri"
        ), refers_to, chunk_no, is_last, data, size, sha1, sha256


def _read_files(chunk_bytes: int, files: Iterator[dict]) -> Iterator[tuple]:
    for uri in map(itemgetter("uri"), files):
        with filesets.open_file(uri) as file:
            stream = (
                gzip.GzipFile(fileobj=file)
                if uri.endswith(".gz")
                else io.BufferedReader(file)
            )
            while line := stream.readline(_MAX_HEADER_BYTES):
                if line.startswith(b"WARC/"):
                    yield from _read_record(stream, chunk_bytes)
                elif line.strip():
                    raise ValueError(
                        f"Expected a WARC record in {uri}, but found {line[:40]!r}."
                    )


def read_archives(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the gzipped or plain archives in the ``uri`` column of ``files`` (e.g. a manifest) into a chunk table.

    A revisit record has one empty chunk, with the full payload's length and SHA-1 taken from its
    headers. Reading fails if an archive is truncated or a payload does not match its declared digest.
    """
    return map_rows(
        filesets.repartition_by_file(files.select("uri")),
        partial(_read_files, chunk_bytes),
        _CHUNKS,
    )
