"""Line-level quality filtering: remove low-quality lines and reject documents that lose too much text.

All logic uses row-level Spark SQL expressions, so there is no shuffle and no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat_ws,
    flatten,
    get,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from termbook.llm.support.frames import (
    WORD_PATTERN,
    let,
    sanitize_text,
    with_struct_fields,
)

LINE_FAULTS = ("navigation", "boilerplate", "punctuation")
REPEAT_WINDOW = 3

# Link and button labels that indicate navigation when they appear alone on a line.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "about us",
    "contact us",
    "sign in",
    "sign up",
    "log in",
    "log out",
    "register",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "read more",
    "share",
    "skip to content",
)
# Common phrases in web page boilerplate.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "javascript is disabled",
    "subscribe to our",
    "follow us on",
    "powered by",
    "add to cart",
    "lorem ipsum",
)

_SYMBOL = r"[#*$%&|<>]"
_MENU_SEPARATOR = r"[|»›·•>](?=\s)"
_MARK_RUN = r"[!?#*$%&=~_^]{2,}"
_SENTENCE_MARK = r"[.!?…。！？؟।]"
_SENTENCE_END = r"""[.!?…:;。！？؟।]["'”’»)\]\s]*+\z"""


@dataclass(frozen=True)
class QualityRules:
    """Document and line quality thresholds. Line thresholds are in characters."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    # Lines up to this length are treated as headings or captions unless they end with sentence punctuation.
    fragment_length: int = 60
    # Boilerplate phrases only flag lines up to this length; longer lines are assumed to just mention them.
    notice_length: int = 200
    # A line is a menu (or noise) if it averages at least one separator (or punctuation run) per this many characters.
    menu_entry_length: int = 30
    noise_spacing: int = 25


def clean_lines(
    docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text"
) -> DataFrame:
    """Add the cleaned text, quality metrics and a ``kept`` flag to each row.

    Removes duplicate lines, lines flagged by ``line_fault`` and lines with no words. Adds these columns:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` (the number of words
      in repeated trigrams). All five are computed on the text before cleaning.
    - ``base_failed``: the document has too few words or too many repeated words.
    - ``kept``: the base checks pass and ``lost_share``, the fraction of characters removed, is within the threshold.
    - ``n_<fault>_lines``, the number of distinct lines with each fault, and ``clean_text``.

    Null text is treated as empty: all counts are 0 and ``kept`` is false. Texts are processed in full, in
    O(n log n) time. Rows are independent, so duplicates get identical results and empty input gives empty output.
    Values exactly at a threshold pass. Added columns overwrite those of the same name; all others are preserved.
    """
    return with_struct_fields(
        docs,
        let(sanitize_text(text), lambda sanitized: _evaluate_quality(sanitized, rules)),
    )


def line_fault(line: Column, rules: QualityRules) -> Column:
    """Return the first of ``LINE_FAULTS`` that applies to the line, or null if none does."""
    length = F.length(line)

    def has_dense_matches(pattern: str, chars_per_match: int) -> Column:
        return regexp_count(line, lit(pattern)) >= greatest(
            length / chars_per_match, lit(2)
        )

    def has_boilerplate_phrase(lowercase_line: Column) -> Column:
        return reduce(or_, map(lowercase_line.contains, BOILERPLATE_PHRASES))

    is_short = length <= rules.fragment_length
    is_menu_label = is_short & line.rlike(
        rf"(?i)\A[^\p{{L}}]*+(?:{'|'.join(MENU_LABELS)})[^\p{{L}}]*+\z"
    )
    is_boilerplate = (length <= rules.notice_length) & let(
        lower(line), has_boilerplate_phrase
    )
    is_fragment = ~(~is_short & line.rlike(_SENTENCE_MARK)) & ~line.rlike(_SENTENCE_END)
    return (
        when(
            is_menu_label | has_dense_matches(_MENU_SEPARATOR, rules.menu_entry_length),
            "navigation",
        )
        .when(is_boilerplate, "boilerplate")
        .when(
            is_fragment | has_dense_matches(_MARK_RUN, rules.noise_spacing),
            "punctuation",
        )
    )


def _evaluate_quality(text: Column, rules: QualityRules) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metrics = struct(
        let(regexp_extract_all(text, lit(WORD_PATTERN), 0), _word_metrics).alias(
            "words"
        ),
        let(lines, lambda bound_lines: _line_metrics(bound_lines, rules)).alias(
            "lines"
        ),
    )

    def apply_rules(bound_metrics: Column) -> Column:
        words = bound_metrics["words"]
        lines = bound_metrics["lines"]
        too_repetitive = (
            100 * words["repeated"] > rules.max_repeat_percent * words["count"]
        )
        base_failed = (words["count"] < rules.min_words) | too_repetitive
        valid_lines = F.filter(lines["judged"], lambda line: line["fault"].isNull())[
            "line"
        ]
        removed_fraction = (lines["chars"] - _total_length(valid_lines)) / greatest(
            lines["chars"], lit(1)
        )
        return struct(
            words["count"].alias("n_words"),
            words["chars"].alias("word_chars"),
            regexp_count(text, lit(_SYMBOL)).cast("long").alias("n_symbols"),
            (lines["count"] - _size(lines["judged"])).alias("n_dup_lines"),
            words["repeated"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & (removed_fraction <= rules.max_lost_share)).alias("kept"),
            removed_fraction.alias("lost_share"),
            *(
                _count_occurrences(lines["judged"]["fault"], fault).alias(
                    f"n_{fault}_lines"
                )
                for fault in LINE_FAULTS
            ),
            array_join(valid_lines, "\n").alias("clean_text"),
        )

    return let(metrics, apply_rules)


def _word_metrics(words: Column) -> Column:
    return struct(
        _size(words).alias("count"),
        _total_length(words).alias("chars"),
        _count_repeated_words(words).alias("repeated"),
    )


def _line_metrics(lines: Column, rules: QualityRules) -> Column:
    classified = transform(
        array_distinct(lines),
        lambda line: struct(line.alias("line"), line_fault(line, rules).alias("fault")),
    )
    return struct(
        _size(lines).alias("count"),
        _total_length(lines).alias("chars"),
        classified.alias("judged"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once.

    Sorting makes duplicate n-grams adjacent. Integers sort much faster than strings, so all n-grams are
    sorted by hash first, and only those with a duplicate hash are then sorted by text.
    """
    offsets = range(REPEAT_WINDOW)

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(
            xxhash64(*(words[start + offset] for offset in offsets)), 32
        ).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(2**31 - 1).cast("int")
        ngram = concat_ws(" ", *(words[start + offset] for offset in offsets))
        return struct(ngram.alias("words"), start.alias("start"))

    hashes = transform(
        sequence(lit(0), size(words) - REPEAT_WINDOW), pack_hash_and_start
    )
    candidates = transform(
        _find_duplicates_by_key(hashes, lambda packed: shiftright(packed, 32)),
        unpack_ngram,
    )
    starts = _find_duplicates_by_key(candidates, lambda ngram: ngram["words"])["start"]
    positions = flatten(
        transform(starts, lambda start: array(*(start + offset for offset in offsets)))
    )
    return when(
        size(words) > REPEAT_WINDOW, _size(array_distinct(positions))
    ).otherwise(0)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all values whose ``key`` occurs more than once. The key must be a prefix of the sort order."""

    def filter_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: key(x).isin(
                *(key(get(ordered, i + offset)) for offset in (-1, 1))
            ),
        )

    return let(sort_array(values), filter_adjacent_duplicates)


def _size(values: Column) -> Column:
    return size(values).cast("long")


def _total_length(texts: Column) -> Column:
    return F.length(array_join(texts, "")).cast("long")


def _count_occurrences(values: Column, target: str) -> Column:
    return _size(F.filter(values, lambda value: value == target))
