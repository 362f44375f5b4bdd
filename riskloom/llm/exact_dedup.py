"""Exact deduplication using composable polynomial fingerprints, verified chunk by chunk.

A fingerprint is a text's bytes evaluated as a base-256 polynomial, modulo a prime. Because
``fingerprint(a + b) = fingerprint(a) + 256 ** len(a) * fingerprint(b)``, the chunks of a large text
can be hashed in parallel, shifted by their byte offset and summed in any order.

Matching fingerprints only identify candidate duplicates. Each candidate is compared chunk by chunk
with its group's canonical document (the smallest id), so hash collisions never affect the result.
"""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    xxhash64,
)

from riskloom.llm.corpus import MAX_BROADCAST_ROWS, documents
from riskloom.llm.expressions import WHITESPACE, byte_chunks
from riskloom.llm.groups import join_groups
from riskloom.llm.tasks import Materializer, map_rows, scratch_tables, materialize
from riskloom.runtime import broadcast_if_small

CHUNK_BYTES = 32 * 1024

# A safe prime, so the multiplicative order of 256 exceeds the length of any text.
MODULUS = 2**61 - 2373

_COPIES_PER_SALT = 64


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips runs that are already a single space."""
    return regexp_replace(
        text, rf"(?:[\x09-\x0D]|\x20[{WHITESPACE}])[{WHITESPACE}]*+", " "
    )


def _split_into_chunks(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    chunks = byte_chunks(normalize_whitespace(col("text")).cast("binary"), chunk_bytes)
    return docs.select(
        *docs.drop("text").columns, posexplode(chunks).alias("chunk_no", "data")
    )


def _hash_chunks(
    chunk_bytes: int, modulus: int, chunks: Iterator[dict]
) -> Iterator[tuple]:
    for chunk in chunks:
        chunk_hash = int.from_bytes(chunk["data"], "little") % modulus
        yield chunk["doc_id"], len(chunk["data"]), chunk_hash * pow(
            256, chunk["chunk_no"] * chunk_bytes, modulus
        ) % modulus


def compute_fingerprints(
    docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``fingerprint`` for each normalised text, independent of chunk size."""
    is_large = octet_length("text") > chunk_bytes
    large_doc_chunks = _split_into_chunks(
        docs.filter(is_large), chunk_bytes
    ).repartition("doc_id", "chunk_no")
    chunks = _split_into_chunks(docs.filter(~is_large), chunk_bytes).union(
        large_doc_chunks
    )
    hashes = map_rows(
        chunks,
        partial(_hash_chunks, chunk_bytes, modulus),
        "doc_id long, n_bytes long, shifted long",
    )
    fingerprint = (F.sum(col("shifted").cast("decimal(28)")) % modulus).cast("long")
    return hashes.groupBy("doc_id").agg(
        F.sum("n_bytes").alias("n_bytes"), fingerprint.alias("fingerprint")
    )


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    """Return documents that share a length and fingerprint, each with its group's canonical id and size."""
    group_keys = ["fingerprint", "n_bytes"]
    groups = fingerprints.groupBy(*group_keys).agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("count")
    )
    return join_groups(fingerprints, groups.filter("count > 1"), group_keys, ["doc_id"])


def _find_hash_collisions(
    docs: DataFrame, candidates: DataFrame, chunk_bytes: int, store: Materializer
) -> DataFrame:
    """Return the ids of candidates whose text differs from their group's canonical document.

    Large groups are salted, and the canonical document's chunks are replicated to every salt bucket.
    """
    salted_df = candidates.select(
        "doc_id", "keep_id", ceil(col("count") / _COPIES_PER_SALT).alias("salts")
    )
    chunks = store(
        _split_into_chunks(
            docs.join(broadcast_if_small(salted_df, MAX_BROADCAST_ROWS), "doc_id"),
            chunk_bytes,
        )
    )
    all_salts = explode(sequence(lit(0), col("salts") - 1)).alias("salt")
    canonical_chunks = chunks.filter("doc_id = keep_id")
    replicated_chunks = canonical_chunks.select(
        "keep_id", "chunk_no", all_salts, col("data").alias("original")
    )
    candidate_chunks = chunks.filter("doc_id != keep_id").withColumn(
        "salt", pmod(xxhash64("doc_id"), "salts")
    )
    chunk_pairs = candidate_chunks.join(
        replicated_chunks, ["keep_id", "chunk_no", "salt"]
    )
    return chunk_pairs.filter("data != original").select("doc_id").distinct()


def find_exact_duplicates(
    rows: DataFrame, chunk_bytes: int = CHUNK_BYTES, modulus: int = MODULUS
) -> DataFrame:
    """Return each document's ``doc_id``, ``keep_id`` (the smallest id with equal text), ``group_size`` and ``kept``.

    Texts are compared after :func:`normalize_whitespace`; null and empty texts are duplicates of each
    other. See :mod:`riskloom.llm.corpus` for null and duplicate ids, extra columns and empty inputs.
    """
    docs = documents(rows)
    with scratch_tables(rows.sparkSession, "exact-dedup") as store:
        unresolved_df = fingerprints = store(
            compute_fingerprints(docs, chunk_bytes, modulus)
        )
        verified_dfs = []
        # Documents that matched the canonical document only by hash collision are regrouped in the next pass.
        while not verified_dfs or not unresolved_df.isEmpty():
            candidates = store(_find_duplicate_candidates(unresolved_df))
            collisions = store(
                _find_hash_collisions(docs, candidates, chunk_bytes, store)
            )
            verified_dfs.append(
                candidates.join(collisions, "doc_id", "left_anti").select(
                    "doc_id", "keep_id"
                )
            )
            unresolved_df = fingerprints.join(collisions, "doc_id", "left_semi")

        members = reduce(DataFrame.union, verified_dfs)
        members_with_counts = join_groups(
            members, members.groupBy("keep_id").count(), ["keep_id"], ["doc_id"]
        )
        keep_id = coalesce("keep_id", "doc_id")
        result_df = fingerprints.join(members_with_counts, "doc_id", "left").select(
            "doc_id",
            keep_id.alias("keep_id"),
            coalesce("count", lit(1)).alias("group_size"),
            (keep_id == col("doc_id")).alias("kept"),
        )
        return materialize(result_df, "copies")
