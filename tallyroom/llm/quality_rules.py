"""Line-level quality filtering: drop non-prose lines, then reject documents that lost too much content.

Every rule is a built-in Spark expression on one row, so cleaning is a single scan without a shuffle.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from tallyroom.llm.columns import let, text_or_empty, expand_struct

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
RULES = ("navigation", "boilerplate", "punctuation")

_SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*(?:\s|$)|[。！？]|[:;]\s*$"""
_NOISE_PATTERN = r"[#*$%&|<>!?^~=_{}\\]"
_MENU_SEPARATOR_PATTERN = r" [|>»›·•/](?: |$)"
_MENU_LINE_PATTERN = (
    r"(?i)^\W*(?:home|menu|search|skip to (?:main )?content|back to top|read more|(?:next|previous)(?: page| post)?"
    r"|(?:log|sign) ?(?:in|out|up)|share(?: this| on \w+)?|page \d+ of \d+)\W*$"
)
_BOILERPLATE_PATTERN = (
    r"(?i)©|\b(?:all rights reserved|copyright (?:\(c\) )?\d{4}|licen[sc]ed under|spdx-license-identifier"
    r"|privacy policy|terms of (?:use|service)|cookie (?:policy|settings)|(?:uses?|accept(?: all)?) cookies"
    r"|enable javascript|javascript is (?:disabled|required)|our newsletter|lorem ipsum)"
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the line-level and document-level quality rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_lost_share: float = 0.4
    max_noise_share: float = 0.1
    tolerated_noise_marks: int = 3
    max_menu_item_chars: int = 30
    max_notice_chars: int = 200


def clean_documents(
    docs: DataFrame, thresholds: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Add ``clean_text``, the ``kept`` flag and the underlying quality metrics.

    A line is removed by the first rule it fails, and counted in ``n_<rule>_lines``:

    - navigation: it is a delimited list of short items, or a common link such as "Read more";
    - boilerplate: it is short and contains a legal, cookie or newsletter phrase;
    - punctuation: it has no sentence-ending punctuation, or too many symbols and exclamation marks.

    Blank lines are preserved. ``lost_share`` is the fraction of line characters removed. ``base_failed`` is true if
    the original text has too few words (``n_words``), or too many in repeated trigrams (``n_repeat_words``).
    A document is kept unless ``base_failed`` is true or ``lost_share`` is too high; a value equal to a threshold
    passes. ``word_chars``, ``n_symbols`` and ``n_dup_lines`` are also computed on the original text.

    A null or empty text scores 0 on all metrics and is rejected. Rows are evaluated independently, so duplicate rows
    get the same result. Texts may be of any length and empty input gives empty output. Other columns pass through,
    unless an output column has the same name.
    """
    text = text_or_empty()
    metrics = let(
        regexp_extract_all(text, lit(WORD_PATTERN), 0),
        lambda words: struct(
            size(words).cast("bigint").alias("n_words"),
            length(array_join(words, "")).cast("bigint").alias("word_chars"),
            regexp_count(text, lit(SYMBOL_PATTERN)).cast("bigint").alias("n_symbols"),
            _count_duplicate_lines(text).cast("bigint").alias("n_dup_lines"),
            _count_words_in_repeated_windows(words)
            .cast("bigint")
            .alias("n_repeat_words"),
        ),
    )
    cleaned = expand_struct(
        expand_struct(docs, metrics),
        let(split(text, "\n"), lambda lines: _clean_lines(lines, thresholds)),
    )
    word_count = col("n_words")
    base_failed = (word_count < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * word_count
    )
    is_kept = ~base_failed & (col("lost_share") <= thresholds.max_lost_share)
    return cleaned.withColumns({"base_failed": base_failed, "kept": is_kept})


def first_failed_rule(
    line: Column, thresholds: QualityThresholds = QualityThresholds()
) -> Column:
    """Return the name of the first rule a line fails, or null if it is prose or blank."""

    def classify_line(line_length: Column) -> Column:
        is_short = line_length <= thresholds.max_notice_chars
        item_count = regexp_count(line, lit(_MENU_SEPARATOR_PATTERN)) + 1
        is_menu = item_count >= greatest(
            line_length / thresholds.max_menu_item_chars, lit(3)
        )
        max_noise_marks = greatest(
            line_length * thresholds.max_noise_share,
            lit(thresholds.tolerated_noise_marks),
        )
        return (
            when(is_menu | (is_short & line.rlike(_MENU_LINE_PATTERN)), "navigation")
            .when(is_short & line.rlike(_BOILERPLATE_PATTERN), "boilerplate")
            .when(
                ~line.rlike(_SENTENCE_END_PATTERN)
                | (regexp_count(line, lit(_NOISE_PATTERN)) > max_noise_marks),
                "punctuation",
            )
        )

    return when(line.rlike(WORD_PATTERN), let(length(line), classify_line))


def _clean_lines(lines: Column, thresholds: QualityThresholds) -> Column:
    def build_result(failures: Column) -> Column:
        removed_text = array_join(
            F.filter(lines, lambda _, i: isnotnull(failures[i])), ""
        )
        return struct(
            *(
                _count_occurrences(failures, rule).alias(f"n_{rule}_lines")
                for rule in RULES
            ),
            (
                length(removed_text) / greatest(length(array_join(lines, "")), lit(1))
            ).alias("lost_share"),
            array_join(F.filter(lines, lambda _, i: isnull(failures[i])), "\n").alias(
                "clean_text"
            ),
        )

    return let(
        transform(lines, lambda line: first_failed_rule(line, thresholds)), build_result
    )


def _count_occurrences(values: Column, target: str) -> Column:
    return size(F.filter(values, lambda value: value == target))


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Each trigram is encoded as a string followed by its position, so sorting makes equal trigrams adjacent.
    """

    def encode_trigram(third_word: Column, pos: Column) -> Column:
        return concat_ws(
            " ", words[pos], words[pos + 1], third_word, pos.cast("string")
        )

    def find_duplicates(entries: Column) -> Column:
        def filter_adjacent_matches(trigrams: Column) -> Column:
            return F.filter(
                entries,
                lambda _, i: trigrams[i].isin(
                    get(trigrams, i - 1), get(trigrams, i + 1)
                ),
            )

        return let(
            transform(entries, lambda entry: substring_index(entry, " ", 3)),
            filter_adjacent_matches,
        )

    duplicates = let(
        sort_array(transform(F.slice(words, 3, size(words)), encode_trigram)),
        find_duplicates,
    )
    starts = transform(
        duplicates, lambda entry: substring_index(entry, " ", -1).cast("int")
    )
    return size(
        array_distinct(
            flatten(transform(starts, lambda pos: array(pos, pos + 1, pos + 2)))
        )
    )
