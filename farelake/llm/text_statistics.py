"""Word, symbol and repetition counts over full texts, using built-in functions and no shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelake.functions.binding import let
from farelake.operators.frames import alias_columns

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
WINDOW_WORDS = 8


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows that begin at the sorted ``starts``."""

    def count_new_words(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(WINDOW_WORDS))

    return F.aggregate(
        F.transform(starts, count_new_words), F.lit(0), lambda acc, x: acc + x
    )


def _duplicate_window_starts(windows: Column) -> Column:
    """Return the start positions of duplicate windows. ``windows`` must be sorted."""

    def is_duplicate(window: Column, index: Column) -> Column:
        previous = F.get(windows, index - 1)
        following = F.get(windows, index + 1)
        return (window["words"] == previous["words"]) | (
            window["words"] == following["words"]
        )

    return F.sort_array(F.filter(windows, is_duplicate)["start"])


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once.

    Most texts have no duplicate window hashes, so the windows themselves are only sorted and
    compared when a hash repeats.
    """

    def slice_window(start: Column) -> Column:
        return F.slice(words, start, WINDOW_WORDS)

    def build_window_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", slice_window(start)).alias("words"), start.alias("start")
        )

    n_windows = F.size(words) - (WINDOW_WORDS - 1)
    starts = F.sequence(F.lit(1), n_windows)
    hashes = F.transform(starts, lambda start: F.xxhash64(slice_window(start)))
    duplicate_starts = let(
        F.sort_array(F.transform(starts, build_window_struct)), _duplicate_window_starts
    )
    return (
        F.when(n_windows < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == n_windows, 0)
        .otherwise(let(duplicate_starts, _count_covered_words))
    )


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text. Words are delimited by ASCII whitespace.

    - ``n_words`` and ``word_chars``: words and their total length in code points;
    - ``n_symbols``: characters matching ``SYMBOL_PATTERN``;
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: words in repeated 8-word windows, including the first occurrence;
    - ``n_lines``: non-blank lines.
    """

    def build_stats(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
        }
        return F.struct(
            *alias_columns(
                {name: count.cast("bigint") for name, count in counts.items()}
            )
        )

    all_words = F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)
    nonblank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return let(
        all_words,
        lambda words: let(nonblank_lines, lambda lines: build_stats(words, lines)),
    )
