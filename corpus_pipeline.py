"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back as the
next stage's ``docs``, which truncates the lineage between stages. Cheap filters run first so that
the expensive deduplication stages process less text.

All stages but the last return ``COLUMNS``, with ``n_chars`` recomputed and ``lang`` or ``source`` set
to null if missing from the input. See :mod:`riskloom.llm.corpus` for the handling of null and duplicate
ids, null texts, long texts, extra columns and empty tables. Deduplication keeps the smallest id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, lit

from riskloom.llm.corpus import MAX_BROADCAST_ROWS, documents
from riskloom.llm.exact_dedup import find_exact_duplicates
from riskloom.llm.jaccard_join import find_near_copies
from riskloom.llm.packing import pack
from riskloom.llm.quality_rules import apply_quality_rules
from riskloom.llm.queries import BYTE_TOKENIZER, END_ID
from riskloom.llm.suffix_dedup import remove_duplicate_substrings
from riskloom.llm.tasks import scratch_tables, materialize
from riskloom.llm.tokenizer import resolve_tokenizer_path
from riskloom.runtime import broadcast_if_small
from riskloom.sources.tables import read_table

_METADATA_COLUMNS = ("lang", "source")
COLUMNS = ("doc_id", "text", *_METADATA_COLUMNS, "n_chars")


def _get_metadata_columns(docs: DataFrame) -> list[str]:
    return [name for name in _METADATA_COLUMNS if name in docs.columns]


def _to_document_schema(df: DataFrame) -> DataFrame:
    missing_columns = {
        name: lit(None).cast("string")
        for name in _METADATA_COLUMNS
        if name not in df.columns
    }
    return df.withColumns(
        {**missing_columns, "n_chars": length("text").cast("long")}
    ).select(*COLUMNS)


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    excluded_ids = broadcast_if_small(
        excluded_docs.select("doc_id"), MAX_BROADCAST_ROWS
    )
    return _to_document_schema(
        documents(docs, _get_metadata_columns(docs)).join(
            excluded_ids, "doc_id", "left_anti"
        )
    )


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty ones, and clean the lines of the rest."""
    return _to_document_schema(
        apply_quality_rules(docs, carry=_get_metadata_columns(docs)).filter("kept")
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, ignoring whitespace differences. Null and empty texts are treated as equal."""
    return _exclude_documents(docs, find_exact_duplicates(docs).filter("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per connected component of near-duplicates.

    Uses a Jaccard similarity threshold of 0.8 on five-word shingles. Texts without words are always kept.
    """
    return _exclude_documents(
        docs, find_near_copies(docs).members.filter("doc_id != component_id")
    )


def cut_repeated_strings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove the remaining duplicate substrings of 200 bytes or more. Documents that become empty are kept."""
    return _to_document_schema(
        remove_duplicate_substrings(docs, carry=_get_metadata_columns(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into 2048-token sequences. Return one row per segment, with its ids."""
    return pack(docs, resolve_tokenizer_path(BYTE_TOKENIZER), END_ID)


STAGES = [
    ("quality_rules", keep_prose),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_join", drop_near_copies),
    ("suffix_dedup", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Only the final output is kept on disk."""
    *cleaning_stages, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with scratch_tables(spark, "corpus-pipeline") as write_scratch_table:
        for _, stage in cleaning_stages:
            docs = write_scratch_table(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)
