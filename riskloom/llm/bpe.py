"""BPE encoding via a sharded lookup table of distinct words, and decoding via a vocabulary join.

Documents are split into words one block at a time. Each block's distinct words are hash-partitioned
across the lookup table's shards, so every word in the corpus is encoded once. The token ids are then
joined back to the block and reassembled by position. Each word is shuffled once per block regardless
of its frequency, and the texts are shuffled only as compressed word indices.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
)
from tokenizers import Tokenizer

from riskloom.llm.arrays import (
    iter_blocks,
    from_byte_buffers,
    to_byte_buffers,
    lists,
    lengths_to_offsets,
    packed,
    run_start_mask,
    hash_strings,
    unpack_array,
    align_batches_by_key,
)
from riskloom.llm.corpus import documents, select_exact_columns, total_bytes
from riskloom.llm.tasks import with_memory_release, compute_shard_count, materialize
from riskloom.llm.tokenizer import (
    BLOCK_BYTES,
    SplitTexts,
    WordEncoder,
    broadcast_definition,
    gather_token_ids,
    load_definition,
    split_words,
)
from riskloom.shipping import Batches, map_batches
from riskloom.sources.tables import create_small_dataframe

_TEXT_BYTES_PER_SHARD = 32 * 2**20
_REQUEST_BYTES = 2**20
_MAX_BROADCAST_PIECES = 1_000_000

# Sending a row to Python costs far more than a lookup, so each row carries several ids, with one join per id.
_IDS_PER_ROW = 8
_IDS_PER_CHUNK = 4096


def _split_blocks(batches: Batches) -> Iterator[tuple[bytes, pa.Array, SplitTexts]]:
    """Yield each block's content hash, document ids and pre-tokenized texts.

    Using the content hash as the join key prevents matching words to another block's positions.
    """
    for block in iter_blocks(batches, "text", BLOCK_BYTES):
        hasher = xxhash.xxh3_128(block["doc_id"].to_numpy())
        for buffer in to_byte_buffers(block["text"]):
            hasher.update(buffer)
        yield hasher.digest(), block["doc_id"], split_words(block["text"])


def _extract_word_positions(batches: Batches) -> Batches:
    for block_id, doc_ids, (words, positions, offsets) in _split_blocks(batches):
        row = {
            "block": block_id,
            "n_words": len(words),
            "doc_ids": packed(doc_ids.to_numpy()),
        }
        yield pa.RecordBatch.from_pylist(
            [{**row, "positions": packed(positions), "offsets": packed(offsets)}]
        )


def _partition_words(shards: int, batches: Batches) -> Batches:
    for block_id, _, (words, _, _) in _split_blocks(batches):
        shard_ids = (hash_strings(words) % np.uint64(shards)).astype(np.int64)
        order = np.argsort(shard_ids, kind="stable")
        rows = []
        for start, end in pairwise(
            [*np.flatnonzero(run_start_mask(shard_ids[order])), len(order)]
        ):
            indices = order[start:end]
            data, offsets = to_byte_buffers(words.take(indices))
            row = {
                "shard": shard_ids[indices[0]],
                "block": block_id,
                "steps": packed(np.diff(indices, prepend=0)),
            }
            rows.append(
                {**row, "words": packed(data), "lengths": packed(np.diff(offsets))}
            )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _unpack_all(blobs: pa.Array | pa.ChunkedArray, dtype: type) -> list[np.ndarray]:
    return [unpack_array(blob.as_py(), dtype) for blob in blobs] or [np.empty(0, dtype)]


def _encode_words(definition: Broadcast, batches: Batches) -> Batches:
    """Encode one shard's stream of words, yielding the token ids for each block."""
    encoder = None
    for requests in iter_blocks(batches, "words", _REQUEST_BYTES):
        encoder = encoder or WordEncoder(definition.value)
        lengths = _unpack_all(requests["lengths"], np.int64)
        data = np.concatenate(_unpack_all(requests["words"], np.uint8))
        words = from_byte_buffers(
            data, lengths_to_offsets(np.concatenate(lengths))
        ).dictionary_encode()
        token_ids = encoder.ids_of(words.dictionary).take(words.indices)
        ids_by_block = [
            token_ids[start:end]
            for start, end in pairwise(lengths_to_offsets(list(map(len, lengths))))
        ]
        yield pa.record_batch(
            {
                "block": requests["block"],
                "steps": requests["steps"],
                "ids": [packed(ids.flatten().to_numpy()) for ids in ids_by_block],
                "counts": [
                    packed(ids.value_lengths().to_numpy()) for ids in ids_by_block
                ],
            }
        )


def _join_by_position(block: pa.Table, answers: pa.Table) -> pa.Table:
    word_indices = np.concatenate(
        [np.cumsum(deltas) for deltas in _unpack_all(answers["steps"], np.int64)]
    )
    if block["n_words"].to_pylist() != [len(word_indices)]:
        raise RuntimeError(
            "The documents changed between two reads. Store them before encoding."
        )
    flat_ids, counts = (
        np.concatenate(_unpack_all(answers[column], np.int32))
        for column in ("ids", "counts")
    )
    ids_by_word = lists(flat_ids, lengths_to_offsets(counts)).take(
        np.argsort(word_indices)
    )
    [row] = block.to_pylist()
    ids = gather_token_ids(
        ids_by_word,
        unpack_array(row["positions"], np.int32),
        unpack_array(row["offsets"], np.int64),
    )
    return pa.table({"doc_id": unpack_array(row["doc_ids"], np.int64), "ids": ids})


def encode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode each document as ``doc_id`` and ``ids``, matching the tokenizers library without added special tokens.

    Null and empty texts produce no tokens. See :mod:`riskloom.llm.corpus` for null and duplicate ids,
    long texts, extra columns and empty inputs. The input is read once for words and once for their
    positions; if it changes between reads, the job fails rather than returning incorrect results.
    """
    spark, docs = df.sparkSession, documents(df)
    num_shards = compute_shard_count(spark, total_bytes(docs), _TEXT_BYTES_PER_SHARD)
    sorted_df = docs.sortWithinPartitions("doc_id")
    words_df = map_batches(
        sorted_df,
        with_memory_release(partial(_partition_words, num_shards)),
        "shard long, block binary, steps binary, words binary, lengths binary",
    )
    token_ids_df = map_batches(
        words_df.repartitionById(num_shards, col("shard").cast("int")),
        with_memory_release(
            partial(_encode_words, broadcast_definition(spark, tokenizer_path))
        ),
        "block binary, steps binary, ids binary, counts binary",
    )
    positions_df = map_batches(
        sorted_df,
        _extract_word_positions,
        "block binary, n_words long, doc_ids binary, positions binary, offsets binary",
    )
    cogrouped = positions_df.groupBy("block").cogroup(token_ids_df.groupBy("block"))
    return cogrouped.applyInArrow(_join_by_position, "doc_id long, ids array<int>")


def _chunk_ids(df: DataFrame, chunk_size: int) -> DataFrame:
    """Explode ``ids`` into ordered chunks of up to ``chunk_size``. A row with no ids still produces one row."""
    start = explode(sequence(lit(1), greatest(lit(1), size("ids")), lit(chunk_size)))
    return (
        df.withColumn("start", start)
        .withColumn("ids", F.slice("ids", col("start"), chunk_size))
        .drop("start")
    )


def _join_pieces(decoder, batches: Batches) -> Batches:
    for batch in align_batches_by_key(batches, "row"):
        starts = np.flatnonzero(run_start_mask(batch["row"].to_numpy()))
        flat_pieces = batch["pieces"].flatten()
        valid_offsets = lengths_to_offsets(flat_pieces.is_valid().to_numpy(False))
        pieces = lists(
            flat_pieces.drop_null(),
            valid_offsets[np.append(starts, len(batch)) * _IDS_PER_ROW],
        )
        texts = (
            list(map(decoder.decode, pieces.to_pylist()))
            if decoder
            else pc.binary_join(pieces, " ")
        )
        yield pa.record_batch({"doc_id": batch["doc_id"].take(starts), "text": texts})


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row of ``doc_id`` and ``ids`` into ``doc_id`` and ``text``, keeping special tokens.

    Unknown and null token ids are skipped, and a null or empty list decodes to an empty string. Rows
    with a null or duplicate ``doc_id`` are decoded like any other. The vocabulary is broadcast, which
    avoids a shuffle and keeps each row's pieces contiguous and in order.
    """
    tokenizer = Tokenizer.from_str(load_definition(tokenizer_path))
    if tokenizer.get_vocab_size() > _MAX_BROADCAST_PIECES:
        raise ValueError(
            f"Expected a vocabulary of at most {_MAX_BROADCAST_PIECES} pieces."
        )
    vocab_df = create_small_dataframe(
        encoded_df.sparkSession, tokenizer.get_vocab().items(), "piece string, id long"
    )
    broadcast_vocab = broadcast(materialize(vocab_df, "vocabulary"))
    slots = range(_IDS_PER_ROW)

    indexed_df = select_exact_columns(encoded_df, "doc_id", "ids").withColumn(
        "row", monotonically_increasing_id()
    )
    # Without codegen, every slice copies its source array, so split long arrays into coarse chunks first.
    chunked_df = _chunk_ids(_chunk_ids(indexed_df, _IDS_PER_CHUNK), _IDS_PER_ROW)
    id_cols = [get("ids", slot).alias(f"id_{slot}") for slot in slots]
    joined_df = chunked_df.select("row", col("doc_id").cast("long"), *id_cols)
    for slot in slots:
        joined_df = joined_df.join(
            broadcast_vocab.toDF(f"piece_{slot}", f"id_{slot}"), f"id_{slot}", "left"
        )
    pieces_df = joined_df.select(
        "row", "doc_id", array(*[f"piece_{slot}" for slot in slots]).alias("pieces")
    )
    return map_batches(
        pieces_df, partial(_join_pieces, tokenizer.decoder), "doc_id long, text string"
    )
