"""Merge half-open byte spans ``[start, end)`` and remove them from documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    octet_length,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from riskloom.llm.expressions import let


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, and return a sorted ``spans`` array for each document."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("gaps", count_if("after_gap").over(doc_window))
        .groupBy("doc_id", "gaps")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )


def _remove_byte_spans(data: Column, spans: Column) -> Column:
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(octet_length(data)))
    retained_slices = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(retained_slices, "")


def _align_to_char_boundary(data: Column, offset: Column, step: int) -> Column:
    """Align ``offset`` to the nearest UTF-8 character boundary in the direction of ``step``."""
    boundary = offset + 3 * step
    for shift in (2 * step, step, 0):
        is_continuation_byte = substring(data, offset + shift + 1, 1).between(
            b"\x80", b"\xbf"
        )
        boundary = when(is_continuation_byte, boundary).otherwise(offset + shift)
    return boundary


def _expand_to_char_boundaries(data: Column, spans: Column) -> Column:
    def expand_span(span: Column) -> Column:
        start = _align_to_char_boundary(data, span["start"], -1)
        end = _align_to_char_boundary(data, span["end"], 1)
        return struct(start.alias("start"), end.alias("end"))

    return transform(spans, expand_span)


def remove_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Remove the UTF-8 byte spans returned by :func:`merge_spans` from documents.

    Returns every document with ``n_bytes`` (original size), ``n_removed``, ``spans`` (original
    offsets) and ``kept_bytes`` added. ``text`` is set to ``kept_bytes`` minus any partial characters
    left at span boundaries. Existing columns with these names are overwritten.
    """
    data = col("text").cast("binary")
    doc_spans = coalesce("spans", array())
    # Never broadcast spans: they grow with the corpus and compress so well that file size underestimates their memory use.
    return (
        docs.drop("spans")
        .join(spans.hint("merge"), "doc_id", "left")
        .withColumns(
            {
                "text": let(
                    data,
                    lambda value: let(
                        _expand_to_char_boundaries(value, doc_spans),
                        lambda expanded: _remove_byte_spans(value, expanded),
                    ),
                ),
                "spans": doc_spans,
                "n_bytes": octet_length("text").cast("long"),
                "n_removed": aggregate(
                    doc_spans,
                    lit(0).cast("long"),
                    lambda acc, span: acc + span["end"] - span["start"],
                ),
                "kept_bytes": let(
                    data, lambda value: _remove_byte_spans(value, doc_spans)
                ).cast("binary"),
            }
        )
    )
