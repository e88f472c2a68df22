"""Text quality metrics, implemented as built-in column expressions.

Each metric is computed within a single row, so no shuffle is needed regardless of document length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    concat,
    get,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from martwright.llm.columns import WORD_PATTERN, let

SYMBOL_PATTERN = "[#*$%&|<>]"


def word_chars(words: Column) -> Column:
    """Count the code points across all words."""
    return length(array_join(words, ""))


def symbols(text: Column) -> Column:
    """Count the markup and decorative characters matching `SYMBOL_PATTERN`."""
    return regexp_count(text, lit(SYMBOL_PATTERN))


def capitals(text: Column) -> Column:
    """Count the uppercase letters in any script."""
    return length(regexp_replace(text, r"\P{Lu}+", ""))


def digits(text: Column) -> Column:
    """Count the ASCII digits (0-9)."""
    return length(regexp_replace(text, "[^0-9]+", ""))


def non_blank_lines(text: Column) -> Column:
    """Return the lines that contain at least one word."""
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def count_duplicates(items: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return let(items, lambda arr: size(arr) - size(array_distinct(arr)))


def stutters(words: Column) -> Column:
    """Count the words that repeat the immediately preceding word."""
    return let(
        words, lambda arr: size(F.filter(arr, lambda w, i: w == get(arr, i - 1)))
    )


def repeated_window_words(words: Column, width: int = 5) -> Column:
    """Count the words covered by n-grams of size `width` that occur more than once in the text."""
    ngram_pattern = " (?=({}))".format(" ".join(["[^ ]++"] * width))
    ngrams = regexp_extract_all(
        concat(lit(" "), array_join(words, " ")), lit(ngram_pattern)
    )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda start, i: least(start - get(starts, i - 1), lit(width))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    def count_repeated_words(arr: Column) -> Column:
        # A hash-based duplicate check rules out most texts, so only the rest need sorting.
        return when(
            count_duplicates(arr) > 0,
            let(_duplicate_positions(arr), count_covered_words),
        ).otherwise(0)

    return let(ngrams, count_repeated_words)


def _duplicate_positions(items: Column) -> Column:
    """Return the indices of elements that occur more than once, in ascending order."""

    def filter_adjacent_matches(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda x, i: x["item"].isin(
                *(get(sorted_items, i + offset)["item"] for offset in (-1, 1))
            ),
        )

    indexed_items = transform(
        items, lambda x, i: struct(x.alias("item"), i.alias("place"))
    )
    return sort_array(let(sort_array(indexed_items), filter_adjacent_matches)["place"])
