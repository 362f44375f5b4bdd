import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from riskloom.llm.packing import HarmonicClasses, pack, pack_pieces, assemble_sequences
from riskloom.llm.queries import BYTE_TOKENIZER
from riskloom.llm.tokenizer import resolve_tokenizer_path
from tests.llm.support import ids_of
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("capacity", "max_slack"), [(2048, 16), (2048, 0), (100, 7), (1, 0), (64, 64)]
)
def test_cuts_cover_every_length_and_fit_size_classes(capacity, max_slack):
    size_classes = HarmonicClasses(capacity, max_slack)
    for length in range(capacity + 1):
        cuts = size_classes.cuts(length)
        assert [
            pos for start, size, _ in cuts for pos in range(start, start + size)
        ] == list(range(length))
        assert all(size * count <= capacity for _, size, count in cuts)
        assert sum(capacity // count - size for _, size, count in cuts) <= max_slack


def test_packs_each_token_once_without_gaps_on_edge_cases(odd_rows, odd_texts):
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    packed_df = pack(
        odd_rows, tokenizer_path, 1, HarmonicClasses(128, 4), pieces_per_lane=50
    )
    pieces = packed_df.collect()

    by_document = defaultdict(list)
    by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(
            by_document[piece.doc_id]
        ) and piece.ids_crc32 == zlib.crc32(piece.ids)
        by_document[piece.doc_id] += ids_of(piece.ids)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert by_document == {
        doc_id: [*tokenizer.encode(text).ids, 1] for doc_id, text in odd_texts.items()
    }

    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert (piece.offset, piece.doc_tokens) == (
            len(by_sequence[piece.sequence_id]),
            len(by_document[piece.doc_id]),
        )
        by_sequence[piece.sequence_id] += ids_of(piece.ids)
    assert max(map(len, by_sequence.values())) <= 128
    assembled = {
        row.sequence_id: ids_of(row.ids)
        for row in assemble_sequences(packed_df, 128, pad_id=50256).collect()
    }
    assert assembled == {
        sequence_id: ids + [50256] * (128 - len(ids))
        for sequence_id, ids in by_sequence.items()
    }


def test_skewed_size_class_packs_densely_across_lanes_regardless_of_partitioning(spark):
    pieces_df = spark.range(3000).selectExpr(
        "id AS doc_id", "0L AS start", "680L AS length", "3L AS per_sequence"
    )
    packed_rows = pack_pieces(pieces_df, pieces_per_lane=300).collect()
    counts = Counter(Counter(piece.sequence_id for piece in packed_rows).values())
    assert set(counts) <= {1, 2, 3} and counts[1] + counts[2] <= 10
    assert_rows_equal(
        pack_pieces(pieces_df.repartition(7), pieces_per_lane=300), packed_rows
    )


def test_empty_input_produces_no_pieces(corpus):
    assert pack(corpus({}), resolve_tokenizer_path(BYTE_TOKENIZER), 1).isEmpty()
