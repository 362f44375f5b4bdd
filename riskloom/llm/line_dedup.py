"""Corpus-wide deduplication of lines, paragraphs and passages.

Texts are split into units, which are normalised and hashed. For each digest, the first occurrence
by rank is kept. Only digests and offsets are shuffled, and partial aggregation reduces each group
to its first occurrence. The join back to the duplicates is salted for very frequent lines.
Passages, which may start and end at any word, are matched by :mod:`riskloom.llm.word_windows`.
"""

import re
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from riskloom.llm.corpus import documents
from riskloom.llm.groups import find_hot_keys
from riskloom.llm.spans import merge_spans, remove_spans
from riskloom.llm.tasks import Materializer, map_rows, scratch_tables, materialize
from riskloom.llm.word_windows import match_windows
from riskloom.operators.columnwise import union_all
from riskloom.operators.skew import balanced_lookup

LINE = rb"[^\n]*+\n?"
PARAGRAPH = rb"(?:[^\n]++|\n(?![ \t\r]*+\n))*+(?:[ \t\r]*+\n)*+"
SENTENCE = rb"(?:[^\n.!?]++|[.!?](?! ))*+(?:[.!?] ++)?"

_UNIT_SCHEMA = "kind int, number int, start int, end int, words int, digest binary"
_DUPLICATE_COLUMNS = ("doc_id", "start", "end", "kept_doc_id", "kept_start")


@dataclass(frozen=True)
class UnitRule:
    """A pattern for a unit and its separator. Runs of duplicate units are removed if they reach ``min_words`` words."""

    pattern: bytes
    min_words: int = 1


@dataclass(frozen=True)
class PassageRule:
    """Matches any duplicate run of at least ``min_words`` consecutive words, regardless of unit boundaries."""

    min_words: int


DedupRules = Sequence[UnitRule | PassageRule]

LINE_RULES = (UnitRule(LINE),)
PARAGRAPH_RULES = (UnitRule(PARAGRAPH),)

# Remove copied passages but keep the short phrases that legitimate documents share. The line and
# sentence rules also catch runs combined from several sources, which match no single passage.
PASSAGE_RULES = (
    UnitRule(LINE, min_words=20),
    UnitRule(SENTENCE, min_words=25),
    PassageRule(min_words=25),
)


def _extract_units(kinds: Sequence[UnitRule], docs: Iterator[dict]) -> Iterator[tuple]:
    patterns = [re.compile(rule.pattern) for rule in kinds]
    for doc in docs:
        doc_id, rank = doc["doc_id"], doc["rank"]
        for rule_index, pattern in enumerate(patterns):
            unit_index = 0
            for unit in pattern.finditer(doc["data"]):
                if (
                    words := unicodedata.normalize(
                        "NFKC", unit[0].decode(errors="replace")
                    )
                    .casefold()
                    .split()
                ):
                    digest = xxhash.xxh3_128_digest(
                        " ".join(words).encode(), rule_index
                    )
                    yield doc_id, rank, rule_index, unit_index, unit.start(), unit.end(), len(
                        words
                    ), digest
                    unit_index += 1


def _find_duplicate_units(units: DataFrame, store: Materializer) -> DataFrame:
    """Return all but the first occurrence of each digest. ``kept_doc_id`` and ``kept_start`` locate the first."""
    units = store(units)
    duplicate_digests = store(units.groupBy("digest").count().filter("count > 1"))
    # Both lookup tables grow with the corpus, so neither is broadcast.
    hot_keys = find_hot_keys(duplicate_digests, "digest")
    join_on_digest = partial(
        balanced_lookup, on=["digest"], dealt_by=["doc_id", "start"], hot=hot_keys
    )
    occurrences = store(
        join_on_digest(units, duplicate_digests.hint("merge"), how="left_semi")
    )
    earliest = expr(
        "min(struct(rank IS NULL, rank, doc_id AS kept_doc_id, start AS kept_start)) AS earliest"
    )
    canonical = (
        occurrences.groupBy("digest")
        .agg(earliest)
        .select("digest", "earliest.kept_doc_id", "earliest.kept_start")
    )
    return join_on_digest(occurrences, store(canonical).hint("merge")).filter(
        "doc_id != kept_doc_id OR start != kept_start"
    )


def _find_duplicate_spans(ranked: DataFrame, kinds: Sequence[UnitRule]) -> DataFrame:
    schema = f"doc_id long, rank {dict(ranked.dtypes)['rank']}, {_UNIT_SCHEMA}"
    with scratch_tables(ranked.sparkSession, "line-dedup") as store:
        duplicates = _find_duplicate_units(
            map_rows(ranked, partial(_extract_units, kinds), schema), store
        )
        run_id = col("number") - row_number().over(
            Window.partitionBy("doc_id", "kind").orderBy("number")
        )
        removable_units = (
            duplicates.withColumn("stretch", run_id)
            .withColumn(
                "words",
                F.sum("words").over(Window.partitionBy("doc_id", "kind", "stretch")),
            )
            .filter(
                col("words") >= lit([rule.min_words for rule in kinds])[col("kind")]
            )
        )
        return materialize(
            removable_units.select(*_DUPLICATE_COLUMNS), "repeated-units"
        )


def _find_duplicate_passages(ranked: DataFrame, rule: PassageRule) -> DataFrame:
    with scratch_tables(ranked.sparkSession, "passage-dedup") as store:
        duplicates, hot_windows = match_windows(ranked, rule.min_words, store)
        return materialize(
            duplicates.unionByName(
                _find_duplicate_units(hot_windows, store).select(*_DUPLICATE_COLUMNS)
            ),
            "repeated-passages",
        )


def repeated_units(
    docs: DataFrame, kinds: DedupRules = LINE_RULES, rank_by: str | None = None
) -> DataFrame:
    """Return the units to remove: ``doc_id``, byte offsets ``start`` and ``end``, ``kept_doc_id`` and ``kept_start``.

    A passage is returned as overlapping spans that together cover it and its trailing whitespace.
    """
    rank = col(rank_by) if rank_by else lit(0)
    ranked = docs.select(
        "doc_id", rank.alias("rank"), col("text").cast("binary").alias("data")
    )
    duplicate_dfs = [
        _find_duplicate_passages(ranked, rule)
        for rule in kinds
        if isinstance(rule, PassageRule)
    ]
    if unit_rules := [rule for rule in kinds if isinstance(rule, UnitRule)]:
        duplicate_dfs.append(_find_duplicate_spans(ranked, unit_rules))
    return union_all(duplicate_dfs)


def remove_duplicate_units(
    df: DataFrame,
    kinds: DedupRules = LINE_RULES,
    rank_by: str | None = None,
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Remove units that duplicate an earlier one after NFKC normalisation, case folding and whitespace collapsing.

    Units are ordered by ``rank_by`` ascending with nulls last, then by ``doc_id`` and offset. Blank
    units are always kept, and null and empty texts have no units. The output has the columns of
    :func:`riskloom.llm.spans.remove_spans`, ``passthrough_cols`` and ``rank_by``. See :mod:`riskloom.llm.corpus`
    for the handling of null and duplicate ids, long texts, extra columns and empty tables.
    """
    docs = documents(
        df,
        [
            name
            for name in dict.fromkeys([*passthrough_cols, rank_by])
            if name not in (None, "doc_id", "text")
        ],
    )
    return remove_spans(docs, merge_spans(repeated_units(docs, kinds, rank_by)))
