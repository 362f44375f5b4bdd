"""Queries that run each operator with production settings over the full tables in a data directory.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality) and ``pages``
(page_id, url, html). Tokenizer files are loaded from the directory set by ``TOKENIZER_DIR``. Large
outputs are reported as lengths and digests.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, sha2, size

from riskloom.llm import bpe, line_dedup, packing, token_files, warc
from riskloom.llm.corpus import documents
from riskloom.llm.exact_dedup import find_exact_duplicates, normalize_whitespace
from riskloom.llm.jaccard_join import find_near_copies
from riskloom.llm.quality_classifier import QualityModel, compute_document_statistics
from riskloom.llm.quality_rules import apply_quality_rules
from riskloom.llm.suffix_dedup import remove_duplicate_substrings
from riskloom.llm.tasks import materialize
from riskloom.llm.tokenizer import resolve_tokenizer_path
from riskloom.runtime import make_unique_path
from riskloom.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_ID = 1


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report its token count and the digests of its ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    encoded = bpe.encode(read_table(spark, data_dir, "documents"), tokenizer_path)
    token_digests = encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
    )
    text_digests = bpe.decode(encoded, tokenizer_path).select(
        "doc_id", sha2("text", 256).alias("decoded_sha256")
    )
    return token_digests.join(text_digests, "doc_id")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find exact duplicates, and report each document's canonical id, group size and normalized text digest."""
    docs = read_table(spark, data_dir, "documents")
    digests = documents(docs).select(
        "doc_id", sha2(normalize_whitespace(col("text")), 256).alias("text_sha256")
    )
    return find_exact_duplicates(docs).join(digests, "doc_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, and report the position of each chunk."""
    return packing.pack(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        END_ID,
    ).drop("ids")


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC, storing each distinct payload only with its last page, and report the records read back."""
    chunks = warc.chunk_pages(read_table(spark, data_dir, "pages"))
    archives = warc.write_archives(
        chunks,
        make_unique_path(spark, "archives"),
        precedence=warc.page_id_of("record_id"),
    )
    records = warc.read_archives(archives).filter("last")
    return records.select(
        warc.page_id_of("record_id").alias("page_id"),
        "payload_bytes",
        col("payload_sha1").alias("payload_digest"),
        "record_type",
        warc.page_id_of("refers_to").alias("refers_to"),
    )


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all duplicate 200-byte substrings, and report each document's removal counts and output digest."""
    return remove_duplicate_substrings(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids to seekable files, read them back, and report each document's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = make_unique_path(spark, "tokens")
    token_files.write_token_files(
        docs, output_dir, resolve_tokenizer_path(WORD_TOKENIZER), END_ID
    )
    stored_ids = token_files.read_token_files(spark, output_dir)
    return stored_ids.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model and score every document. One third, flagged ``held_out``, is excluded from training."""
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    statistics = materialize(
        compute_document_statistics(read_table(spark, data_dir, "documents")),
        "statistics",
    )
    model = QualityModel.fit(
        statistics, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(statistics).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules, and report each document's metrics, ``kept`` flag and removed line counts."""
    results = apply_quality_rules(read_table(spark, data_dir, "documents")).drop("text")
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return results.select(*leading_columns, *results.drop(*leading_columns).columns)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents connected by a Jaccard similarity of at least 0.8 over five-word shingles."""
    return find_near_copies(read_table(spark, data_dir, "documents")).members


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and return each cleaned text with its removed spans."""
    deduplicated = line_dedup.remove_duplicate_units(
        read_table(spark, data_dir, "documents"), line_dedup.PASSAGE_RULES
    )
    return deduplicated.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "spans",
        "text",
    )
