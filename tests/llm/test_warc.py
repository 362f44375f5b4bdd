import gzip
import hashlib
import tracemalloc
from base64 import b32encode
from collections import defaultdict

import pytest
from pyspark.errors import PythonException

from riskloom.llm import warc
from tests.llm.support import generate_text

_PAGE_SCHEMA = "page_id long, url string, html string"

# Synthetic inputs: a page body that resembles a WARC record, and a URL that attempts header injection.
_FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
_HEADER_INJECTION_URL = "http://example.com/é x\r\nWARC-Type: revisit"


def _sha1(payload: bytes) -> str:
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _round_trip(chunks_df, output_dir, **options):
    """Write and re-read archives, verify running digests, and return (type, URL, refers_to, payload) by page ID."""
    archives_df = warc.write_archives(
        chunks_df, str(output_dir), warc.page_id_of("record_id"), **options
    )
    payloads, records = defaultdict(bytes), {}
    for chunk in (
        warc.read_archives(archives_df, chunk_bytes=1000).orderBy("chunk_no").collect()
    ):
        payloads[chunk.record_id] += chunk.data
        assert len(chunk.data) <= 1000 and chunk.record_id not in records
        if chunk.record_type == "response":
            partial_payload = payloads[chunk.record_id]
            assert (chunk.payload_bytes, chunk.payload_sha1) == (
                len(partial_payload),
                _sha1(partial_payload),
            )
        if chunk.last:
            records[chunk.record_id] = chunk
    for record in records.values():
        full_payload = payloads[record.refers_to or record.record_id]
        assert (record.payload_bytes, record.payload_sha1) == (
            len(full_payload),
            _sha1(full_payload),
        )
    return {
        int(urn.removeprefix("urn:page:")): (
            record.record_type,
            record.url,
            record.refers_to,
            payloads[urn].decode(),
        )
        for urn, record in records.items()
    }


def test_round_trip_handles_edge_case_pages(table, tmp_path):
    long_text = generate_text(30_000, 1)
    rows = [
        (9, "a", long_text),
        (10, "b", long_text),
        (-1, None, None),
        (2, "", ""),
        (3, _HEADER_INJECTION_URL, _FAKE_WARC_HEADER),
    ]
    rows += [
        (None, "c", "no id"),
        (4, "d", "same"),
        (4, "d", "same"),
        (4, "e", "other"),
    ]
    pages_df = table(_PAGE_SCHEMA, *rows).selectExpr("*", "1 AS data", "2 AS record_id")
    assert _round_trip(
        warc.chunk_pages(pages_df, chunk_bytes=777), tmp_path, file_bytes=500
    ) == {
        9: ("revisit", "a", "urn:page:10", ""),
        10: ("response", "b", None, long_text),
        -1: ("revisit", warc.NO_URL, "urn:page:2", ""),
        2: ("response", warc.NO_URL, None, ""),
        3: (
            "response",
            "http://example.com/%C3%A9%20x%0D%0AWARC-Type:%20revisit",
            None,
            _FAKE_WARC_HEADER,
        ),
        4: ("response", "d", None, "same"),
    }
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.glob("*.gz")
    )


def test_payloads_below_min_revisit_bytes_are_written_as_responses(table, tmp_path):
    pages_df = table(
        _PAGE_SCHEMA,
        (1, "u", "abc"),
        (2, "u", "abc"),
        (3, "u", "abcd"),
        (4, "u", "abcd"),
    )
    records = _round_trip(warc.chunk_pages(pages_df), tmp_path, min_revisit_bytes=4)
    assert [records[page_id][0] for page_id in (1, 2, 3, 4)] == [
        "response",
        "response",
        "revisit",
        "response",
    ]


def test_rewriting_archives_preserves_records(table, tmp_path):
    chunks_df = warc.chunk_pages(
        table(_PAGE_SCHEMA, (1, "u", "abc"), (2, "u", "abc"), (3, "u", "other"))
    )
    archives_df = warc.write_archives(
        chunks_df, str(tmp_path / "first"), warc.page_id_of("record_id")
    )
    rewritten = _round_trip(
        warc.read_archives(archives_df, chunk_bytes=2), tmp_path / "second"
    )
    assert rewritten == _round_trip(chunks_df, tmp_path / "third")


def test_empty_input_produces_no_archives(table, tmp_path):
    assert _round_trip(warc.chunk_pages(table(_PAGE_SCHEMA)), tmp_path) == {}


def _build_warc_record(payload: bytes, digest: str, content_length: int) -> bytes:
    header = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Payload-Digest: sha1:{digest}\r\n"
    return (
        f"{header}Content-Length: {content_length}\r\n\r\n".encode()
        + payload
        + b"\r\n\r\n"
    )


def test_streams_large_third_party_record_with_bounded_memory(tmp_path):
    payload = bytes(40 * 2**20)
    (tmp_path / "huge.warc").write_bytes(
        _build_warc_record(payload, _sha1(payload), len(payload))
    )
    tracemalloc.start()
    n_chunks = sum(
        1
        for _ in warc._read_files(
            2**16, iter([{"uri": (tmp_path / "huge.warc").as_uri()}])
        )
    )
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_chunks == 640 and peak_bytes < 2**21


# Synthetic corrupt archives: a modified payload, a truncated record and non-WARC bytes.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (_build_warc_record(b"abd", _sha1(b"abc"), 3), "does not match its digest"),
        (_build_warc_record(b"abc", _sha1(b"abc"), 99), "ends inside a record"),
        (b"stray\r\n", "Expected a WARC record"),
    ],
)
def test_corrupt_archives_raise_errors(table, tmp_path, content, complaint):
    (tmp_path / "bad.warc").write_bytes(content)
    with pytest.raises(PythonException, match=complaint):
        warc.read_archives(
            table("uri string", ((tmp_path / "bad.warc").as_uri(),))
        ).collect()
