import io
from itertools import accumulate

import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from riskloom.llm.queries import WORD_TOKENIZER
from riskloom.llm.token_files import (
    TokenFile,
    read_documents,
    read_token_files,
    write_token_files,
)
from riskloom.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import ids_of


@pytest.fixture(scope="module")
def expected(odd_texts) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    ids_by_doc = {
        doc_id: [*tokenizer.encode(odd_texts[doc_id]).ids, 1]
        for doc_id in sorted(odd_texts)
    }
    starts = accumulate(map(len, ids_by_doc.values()), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, ids), start in zip(ids_by_doc.items(), starts)
    ]


@pytest.fixture(scope="module")
def files(odd_rows, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    manifest = write_token_files(
        odd_rows,
        str(output_dir),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        file_bytes=300,
    )
    return [output_dir / row.name for row in manifest.orderBy("start").collect()]


def _collect_unpacked_rows(df) -> list[tuple]:
    return sorted((*row[:3], ids_of(row.ids)) for row in df.collect())


def test_round_trip_preserves_order_and_ignores_files_from_failed_attempts(
    spark, files, expected
):
    (files[0].parent / "lost-attempt.tokens.zst").write_bytes(files[0].read_bytes())
    assert len(files) > 2
    assert (
        _collect_unpacked_rows(read_token_files(spark, str(files[0].parent)))
        == expected
    )


def test_standard_zstd_reader_returns_raw_token_ids(files, expected):
    concatenated = io.BytesIO(b"".join(path.read_bytes() for path in files))
    content = (
        zstandard.ZstdDecompressor()
        .stream_reader(concatenated, read_across_frames=True)
        .read()
    )
    assert ids_of(content) == [token for *_, ids in expected for token in ids]


def test_read_documents_returns_each_requested_document_once(table, files, expected):
    requested_df = table(
        "doc_id long", (103,), (103,), (-5,), (50,), (None,), (2**40,), (2**41,), (-9,)
    )
    expected_rows = [row for row in expected if row[0] in (-5, 103, 2**40)]
    assert (
        _collect_unpacked_rows(read_documents(requested_df, str(files[0].parent)))
        == expected_rows
    )


def test_corruption_is_detected_and_isolated_to_one_frame(files, expected):
    # Simulate corruption by flipping one bit of the first document's checksum.
    content = bytearray(files[0].read_bytes())
    n_frames = int.from_bytes(content[-9:-5], "little")
    content[-9 - 12 * n_frames + 8] ^= 1
    corrupt_file = TokenFile(pa.BufferReader(bytes(content)))
    assert ids_of(corrupt_file.ids(1)) == expected[1][3]
    with pytest.raises(ValueError, match="checksum"):
        corrupt_file.ids(0)
    with pytest.raises(ValueError, match="cut short"):
        TokenFile(pa.BufferReader(bytes(content[:-1])))


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(
    spark, corpus, tmp_path
):
    write_token_files(
        corpus({}), str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), 1
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    assert read_documents(corpus({1: "a"}), str(tmp_path)).isEmpty()
    with pytest.raises(FileExistsError):
        write_token_files(
            corpus({1: "a"}), str(tmp_path), resolve_tokenizer_path(WORD_TOKENIZER), 1
        )
