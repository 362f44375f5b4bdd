"""Harmonic bin packing of documents into fixed-capacity training sequences.

A piece of about 1/k of the capacity belongs to size class k, and every sequence of that class holds
exactly k pieces. Sequences can therefore be filled by count, independently of each other, and each
class is hash-partitioned into buckets (the ``lane`` column) that workers pack in parallel.

Plain harmonic packing wastes up to half of a sequence. To reduce padding, each document is first
split so that its last piece nearly fills its slot and all the others fill theirs exactly.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from riskloom.llm.corpus import documents
from riskloom.llm.tasks import materialize
from riskloom.llm.tokenizer import ID_TYPE, tokenize
from riskloom.sources.tables import create_small_dataframe

MAX_CAPACITY = 2**20


@dataclass(frozen=True)
class HarmonicClasses:
    """Size classes for a sequence capacity. A document leaves at most ``max_slack`` positions of its slots unused."""

    capacity: int = 2048
    max_slack: int = 16

    def __post_init__(self):
        if not 1 <= self.capacity <= MAX_CAPACITY or self.max_slack < 0:
            raise ValueError(
                f"Expected a capacity from 1 to {MAX_CAPACITY} and a slack of at least 0."
            )

    @cached_property
    def slots(self) -> list[int]:
        """Ascending slot sizes ``capacity // k``. Similar sizes are skipped, as each class wastes half a sequence."""
        candidate_slots = sorted(
            {self.capacity // k for k in range(1, self.capacity + 1)}
        )
        slots = [max(slot for slot in candidate_slots if slot <= self.max_slack + 1)]
        for slot in candidate_slots:
            if slot > slots[-1] + self.max_slack or slots[-1] < slot == self.capacity:
                slots.append(slot)
        return slots

    def cuts(self, length: int) -> list[tuple[int, int, int]]:
        """Split ``length`` tokens (at most the capacity) into ``(start, length, pieces per sequence)`` tuples."""
        pieces, start = [], 0
        while remaining := length - start:
            slot = min(slot for slot in self.slots if slot >= remaining)
            if slot - remaining > self.max_slack:
                slot = max(slot for slot in self.slots if slot < remaining)
            pieces.append((start, min(slot, remaining), self.capacity // slot))
            start += min(slot, remaining)
        return pieces


def split_into_pieces(tokens: DataFrame, classes: HarmonicClasses) -> DataFrame:
    """Split tokenised documents into full sequences, and the remainder into pieces that fit the size classes."""
    capacity = classes.capacity
    id_bytes = ID_TYPE.itemsize
    splits_by_remainder = create_small_dataframe(
        tokens.sparkSession,
        [(remainder, classes.cuts(remainder)) for remainder in range(capacity)],
        "rest long, cuts array<struct<start: long, length: long, per_sequence: long>>",
    )
    with_token_count = tokens.withColumn(
        "doc_tokens", expr(f"octet_length(ids) div {id_bytes}")
    )
    full_pieces = f"""transform(array_repeat(0, int(doc_tokens div {capacity})), (_, n) ->
        struct(n * {capacity}L AS start, {capacity}L AS length, 1L AS per_sequence))"""
    remainder_pieces = "transform(cuts, cut -> struct(doc_tokens - rest + cut.start AS start, cut.length, cut.per_sequence))"
    pieces_with_ids = f"""transform(concat({full_pieces}, {remainder_pieces}), piece -> struct(
        piece.start, piece.length, piece.per_sequence,
        substring(ids, int(piece.start * {id_bytes} + 1), int(piece.length * {id_bytes})) AS ids))"""
    return (
        with_token_count.join(
            broadcast(splits_by_remainder), col("doc_tokens") % capacity == col("rest")
        )
        .select("doc_id", "doc_tokens", inline(expr(pieces_with_ids)))
        .withColumn("ids_crc32", crc32("ids"))
    )


def pack_pieces(pieces: DataFrame, pieces_per_lane: int) -> DataFrame:
    """Assign ``sequence_id`` and ``offset`` by ``doc_id`` and ``start``. Only a bucket's last sequence can be short."""
    counts = sorted(pieces.groupBy("per_sequence").count().collect())
    bucket_counts = [-(-count // pieces_per_lane) for _, count in counts]
    buckets_by_class = create_small_dataframe(
        pieces.sparkSession,
        zip(
            [per_sequence for per_sequence, _ in counts],
            bucket_counts,
            accumulate(bucket_counts, initial=0),
        ),
        "per_sequence long, lanes long, first_lane long",
    )
    bucket_window = Window.partitionBy("lane").orderBy("doc_id", "start")
    sequence_window = Window.partitionBy("lane", "sequence_id").orderBy(
        "doc_id", "start"
    )
    return (
        pieces.join(broadcast(buckets_by_class), "per_sequence")
        .withColumn(
            "lane", col("first_lane") + pmod(xxhash64("doc_id", "start"), "lanes")
        )
        .withColumn("before", row_number().over(bucket_window) - 1)
        .withColumn(
            "sequence_id",
            expr(f"(before div per_sequence) * {sum(bucket_counts)} + lane"),
        )
        .select(
            "doc_id",
            "start",
            "sequence_id",
            (F.sum("length").over(sequence_window) - col("length")).alias("offset"),
        )
    )


def pack(
    df: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    classes: HarmonicClasses = HarmonicClasses(),
    pieces_per_lane: int = 2048,
) -> DataFrame:
    """Tokenise documents, append ``eos_id`` to each, and pack them. Every token belongs to exactly one piece.

    Returns one row per piece: ``doc_id``, ``start`` and ``length`` in its document, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` (unique, not consecutive), ``offset`` in the sequence, and ``ids`` as little-endian 32-bit
    integers. The result is independent of partitioning, and ``ids`` is shuffled only if used downstream.

    A null or empty text yields only the EOS token, and equal-length pieces are ordered by id. See
    :mod:`riskloom.llm.corpus` for the handling of null and duplicate ids, extra columns and empty tables.
    """
    pieces = materialize(
        split_into_pieces(tokenize(documents(df), tokenizer_file, eos_id), classes),
        "pieces",
    )
    packed = pieces.join(pack_pieces(pieces, pieces_per_lane), ["doc_id", "start"])
    return packed.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def assemble_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Build one row per sequence: ``sequence_id``, the offsets of its ``pieces``, ``n_tokens`` and padded ``ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return grouped.select(
        "sequence_id",
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        "n_tokens",
        rpad(
            token_ids,
            capacity * ID_TYPE.itemsize,
            lit(pad_id.to_bytes(ID_TYPE.itemsize, "little")),
        ).alias("ids"),
    )
