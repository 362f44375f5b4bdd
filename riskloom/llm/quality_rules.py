"""Line-first cleaning: remove the lines that are not prose, then reject documents that lose too much.

Everything is one projection of built-in functions. There is no shuffle and no Python on executors,
and the work on a text grows as n log n with its words.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    col,
    concat_ws,
    explode,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from riskloom.llm.corpus import documents
from riskloom.llm.expressions import WHITESPACE, let

SYMBOLS = "#*$%&|<>"

# What stands between the entries of a menu or a breadcrumb trail.
MENU_SEPARATORS = "|»›·•"

# Marks that end a sentence, and those that may follow them.
SENTENCE_ENDS = ".!?…。！？؟।"
CLOSING_MARKS = "\"'”’»)]"

# Controls of a web page, when they open a short line.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "log in",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)

# Legal notices and placeholders, wherever they stand in a short line.
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "released under the",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

LINE_VIOLATIONS = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """The limits for documents, and then for lines. A value that equals its limit passes."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_percent: int = 50

    max_marks_percent: int = 10
    max_menu_entry_chars: int = 30
    max_navigation_chars: int = 40
    max_boilerplate_chars: int = 160


def _words(text: Column) -> Column:
    return array_remove(split(text, f"[{WHITESPACE}]+"), "")


def _has_word(line: Column) -> Column:
    return line.rlike(f"[^{WHITESPACE}]")


def _count_characters(characters: str, text: Column) -> Column:
    return regexp_count(text, lit(f"[{re.escape(characters)}]"))


def _build_phrase_pattern(phrases: Sequence[str]) -> str:
    return f"(?:{'|'.join(map(re.escape, phrases))})"


def detect_line_violation(line: Column, rules: QualityRules) -> Column:
    """The first of ``LINE_FAULTS`` that a line has, or null. Blank lines have none.

    Navigation is a row of short entries between separators, or a control such as "read more".
    Boilerplate is a short legal notice. Punctuation fails if no sentence ends in the line, or if
    it is strewn with symbols and exclamation marks.
    """
    length = F.length(line).cast("long")

    def make_a_menu(separators: Column) -> Column:
        return (separators >= 2) & (
            length / (separators + 1) <= rules.max_menu_entry_chars
        )

    def are_too_many(marks: Column) -> Column:
        return (marks > 3) & (
            100 * marks.cast("long") > length * rules.max_marks_percent
        )

    is_menu = let(_count_characters(MENU_SEPARATORS, line), make_a_menu)
    is_control = (length <= rules.max_navigation_chars) & line.rlike(
        rf"(?i)^\W*{_build_phrase_pattern(NAVIGATION_PHRASES)}\b"
    )
    is_notice = (length <= rules.max_boilerplate_chars) & line.rlike(
        f"(?i){_build_phrase_pattern(BOILERPLATE_PHRASES)}"
    )
    ends_sentence = line.rlike(
        rf"[{SENTENCE_ENDS}][{re.escape(CLOSING_MARKS)}]*+(?![!-~])"
    )
    is_strewn = let(_count_characters(f"{SYMBOLS}!", line), are_too_many)
    return (
        when(~_has_word(line), None)
        .when(is_menu | is_control, "navigation")
        .when(is_notice, "boilerplate")
        .when(~ends_sentence | is_strewn, "punctuation")
    )


def _count_repeated_ngram_words(words: Column, width: int) -> Column:
    """How many words lie in a window of ``width`` words that occurs more than once."""

    def repeated(ordered: Column) -> Column:
        def has_equal_neighbour(entry: Column, place: Column) -> Column:
            return entry["window"].isin(
                *[get(ordered, place + step)["window"] for step in (-1, 1)]
            )

        return F.filter(ordered, has_equal_neighbour)

    def covered(starts: Column) -> Column:
        gains = transform(
            starts,
            lambda start, place: least(lit(width), start - get(starts, place - 1)),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    def count(windows: Column) -> Column:
        numbered = transform(
            windows,
            lambda window, start: struct(window.alias("window"), start.alias("start")),
        )
        starts = sort_array(let(sort_array(numbered), repeated)["start"])
        all_differ = size(array_distinct(windows)) == size(windows)
        return when(all_differ, 0).otherwise(let(starts, covered))

    starts = sequence(lit(0), size(words) - width)
    windows = transform(
        starts,
        lambda start: concat_ws(" ", *[words[start + ahead] for ahead in range(width)]),
    )
    return when(size(words) > width, let(windows, count)).otherwise(0)


def _measures(
    text: Column, words: Column, lines: Column, rules: QualityRules
) -> Column:
    """The counts of the text as it came, and what cleaning makes of its ``lines``, each with its fault."""
    worded = F.filter(lines["line"], _has_word)
    faults = lines["fault"]
    failed = F.filter(lines, lambda line: line["fault"].isNotNull())
    counts = {
        "n_words": size(words),
        "word_chars": F.length(array_join(words, "")),
        "n_symbols": _count_characters(SYMBOLS, text),
        "n_dup_lines": let(worded, lambda own: size(own) - size(array_distinct(own))),
        "n_repeat_words": _count_repeated_ngram_words(words, rules.repeat_window),
        **{
            f"n_{fault}_lines": size(lines) - size(array_remove(faults, fault))
            for fault in LINE_VIOLATIONS
        },
        "line_chars": F.length(text) - size(lines) + 1,
        "lost_chars": F.length(array_join(failed["line"], "")),
    }
    cleaned = array_join(
        F.filter(lines, lambda line: line["fault"].isNull())["line"], "\n"
    )
    return struct(
        cleaned.alias("text"),
        *[count.cast("long").alias(name) for name, count in counts.items()],
    )


def apply_quality_rules(
    rows: DataFrame, rules: QualityRules = QualityRules(), carry: Sequence[str] = ()
) -> DataFrame:
    """Every document with its cleaned ``text``, its counts and the verdict ``kept``.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the
    text as it came, and ``base_failed`` says that it is too short or too repetitive. The other
    counts say which lines were removed, and how many of the ``line_chars`` are ``lost_chars``.

    Null and empty texts have no words and are rejected. ``carry`` columns named like a result are
    replaced. Null and repeated ids, long texts, other columns and empty tables follow
    :mod:`riskloom.llm.corpus`.
    """
    text = col("text")
    lines = transform(
        split(text, "\n"),
        lambda line: struct(
            line.alias("line"), detect_line_violation(line, rules).alias("fault")
        ),
    )
    measures = let(
        _words(text),
        lambda words: let(lines, lambda judged: _measures(text, words, judged, rules)),
    )
    # Behind a generator the measures are computed once, and not again for each column and filter that uses them.
    measured = documents(rows, carry).withColumn("_measures", explode(array(measures)))
    names = measured.schema["_measures"].dataType.names
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    loses_too_much = 100 * col("lost_chars") > rules.max_lost_percent * col(
        "line_chars"
    )
    return (
        measured.withColumns({name: col("_measures")[name] for name in names})
        .withColumn("base_failed", (col("n_words") < rules.min_words) | too_repetitive)
        .withColumn("kept", ~col("base_failed") & ~loses_too_much)
        .drop("_measures")
    )
