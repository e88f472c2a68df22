"""Corpus-wide passage deduplication using sliding windows of sentences and words.

Spans are hashed and joined on their hashes across the corpus, and every occurrence after the first
is removed (Raffel et al., 2020).

A window starts at every word, so one row per window would be several times the corpus size.
Instead, each window gets a seed: the minimum hash of its word n-grams (winnowing; Schleimer et al.,
2003). Adjacent windows around the same seed form a window group, which is matched as a single span.
Identical windows have identical seeds, so only distinct groups that share a seed need to be
compared window by window, and no duplicates are missed. Texts are shuffled twice: once to join
with those groups and once to join with their removal ranges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    get,
    inline,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from martwright.llm.arrays import offsets_to_group_ids, run_offsets
from martwright.llm.columns import let, unique_column_name, text_or_empty
from martwright.llm.execution import (
    Batches,
    map_batches,
    materialize,
    materialize_with_cleanup,
)
from martwright.llm.words import TokenizedTexts

_SPAN_SCHEMA = pa.schema(
    {
        "seed": pa.int64(),
        "hash": pa.int64(),
        "doc_id": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
    }
)
_MAX_DOC_ID = 2**63 - 1
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SpanRule:
    """A span is at least `sentences` consecutive sentences containing at least `min_words` words.

    `min_words` avoids chance matches between short sentences. To catch duplicates within a few long
    sentences, any window of `long_words` words is also a span, regardless of sentence boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30

    def shortest_spans(self, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return start and end indices of the shortest spans starting and ending at each sentence.

        `offsets` holds the word offsets of the sentences. These spans cover every longer span, so
        no others need to be hashed.
        """
        boundaries = np.arange(len(offsets))
        forward_ends = self._ends(offsets)
        backward_starts = boundaries[-1] - self._ends(offsets[-1] - offsets[::-1])[::-1]
        forward_mask = forward_ends < len(offsets)
        backward_mask = (backward_starts >= 0) & (
            forward_ends[np.maximum(backward_starts, 0)] != boundaries
        )
        starts = np.append(boundaries[forward_mask], backward_starts[backward_mask])
        return starts, np.append(forward_ends[forward_mask], boundaries[backward_mask])

    def _ends(self, offsets: np.ndarray) -> np.ndarray:
        min_word_ends = np.searchsorted(offsets, offsets + self.min_words)
        default_ends = np.maximum(
            np.arange(len(offsets)) + self.sentences, min_word_ends
        )
        return np.minimum(
            default_ends, np.searchsorted(offsets, offsets + self.long_words)
        )


def remove_repeated_spans(
    docs: DataFrame, rule: SpanRule = SpanRule(), removed_column: str = "removed"
) -> DataFrame:
    """Remove spans that occurred earlier from `text`, and add the ranges as `removed_column`.

    Spans match if their words match. Occurrences are ordered by `doc_id` (nulls last), text hash,
    then position in the text. Each word is removed with its trailing whitespace. Each range's
    `start` and `end` are UTF-8 byte offsets into the original text.

    All rows are kept, and texts of any length are processed in full. Null and empty texts are
    unchanged. Rows with the same id and text count as one document and get the same result. Empty
    input returns no rows. Other columns pass through, nulls included; an existing column named
    `removed_column` is replaced.
    """
    key_col = unique_column_name(docs, "key")
    ranges_col = unique_column_name(docs, "cuts")
    ranges_by_doc = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_removal_ranges(docs, rule)
    ).toDF(key_col, ranges_col)
    empty_ranges = array().cast("array<struct<start: int, end: int>>")
    updates = {
        "text": when(isnull(ranges_col), col("text")).otherwise(
            _remove_ranges(col(ranges_col))
        ),
        removed_column: coalesce(ranges_col, empty_ranges),
    }
    keyed_docs = docs.withColumn(key_col, struct(*_document_key_columns()))
    # Avoid a broadcast: the ranges grow with the corpus, and their compressed size is no safe bound.
    return (
        keyed_docs.join(ranges_by_doc.hint("merge"), key_col, "left")
        .withColumns(updates)
        .drop(key_col, ranges_col)
    )


def _document_key_columns() -> list[Column]:
    doc_id = coalesce(col("doc_id").cast("long"), lit(_MAX_DOC_ID))
    return [doc_id.alias("doc_id"), xxhash64("text").alias("text_hash")]


def _find_removal_ranges(docs: DataFrame, rule: SpanRule) -> DataFrame:
    """Return the byte ranges to remove for each document that contains a duplicate span."""
    texts = docs.select(
        *_document_key_columns(), text_or_empty().cast("binary").alias("text")
    )
    spans = map_batches(texts, partial(_hash_spans, rule), _SPAN_SCHEMA)
    candidate_spans = materialize_with_cleanup(
        docs.sparkSession, lambda: _filter_shared_seeds(materialize(spans))
    )
    first_spans, duplicate_spans = _split_first_occurrences(candidate_spans)
    # Duplicate window groups are removed in full, and their first occurrence has the same windows.
    window_groups = _extract_span_texts(texts, _filter_shared_seeds(first_spans))
    windows = materialize(
        map_batches(
            window_groups, partial(_hash_windows, rule.long_words), _SPAN_SCHEMA
        )
    )
    _, duplicate_windows = _split_first_occurrences(windows)
    duplicates = duplicate_spans.unionByName(duplicate_windows)
    ranges = let(collect_set(struct("start", "end")), _merge_ranges)
    return duplicates.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
        ranges.alias("cuts")
    )


def _filter_shared_seeds(spans: DataFrame) -> DataFrame:
    # Materialize the aggregates so Spark can split join partitions skewed by very common spans.
    shared_seeds = materialize(
        spans.groupBy("seed").count().filter(col("count") > 1).select("seed")
    )
    return spans.join(shared_seeds.hint("merge"), "seed")


def _split_first_occurrences(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split spans into the first occurrence of each distinct span and the remaining duplicates."""
    position = struct("doc_id", "text_hash", "start", "end")
    first_spans = materialize(
        spans.groupBy("seed", "hash").agg(F.min(position).alias("first"))
    )
    duplicates = spans.join(first_spans.hint("merge"), ["seed", "hash"]).filter(
        position != col("first")
    )
    return first_spans.select("seed", "first.*"), duplicates.drop("first")


def _extract_span_texts(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Return one row per span, with its `text` and its byte `offset` in the document."""

    def extract_spans(data: Column) -> Column:
        def extract_span(span: Column) -> Column:
            text = substring(data, span["start"] + 1, span["end"] - span["start"])
            return struct(span["start"].alias("offset"), text.alias("text"))

        return transform("spans", extract_span)

    join_keys = ["doc_id", "text_hash"]
    spans_by_doc = spans.groupBy(*join_keys).agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    texts_with_spans = texts.join(spans_by_doc.hint("merge"), join_keys)
    return texts_with_spans.select(*join_keys, inline(let(col("text"), extract_spans)))


def _hash_spans(rule: SpanRule, batches: Batches) -> Iterator[list]:
    """Hash all window groups, plus the sentence spans too short to contain a full window."""
    for batch in batches:
        words = TokenizedTexts.of(batch["text"])
        hashes, offsets = words.hashes(), words.sentence_words()
        remaining_words = _count_remaining_words(words)
        starts, ends = (offsets[indices] for indices in rule.shortest_spans(offsets))
        is_short = (ends - starts <= remaining_words[starts]) & (
            ends - starts < rule.long_words
        )
        yield _span_columns(batch, words, hashes, starts[is_short], ends[is_short])

        window_starts = np.flatnonzero(remaining_words >= rule.long_words)
        if len(window_starts):
            seeds, starts, ends = _group_windows_by_seed(
                hashes, window_starts, rule.long_words
            )
            _, *columns = _span_columns(batch, words, hashes, starts, ends)
            yield [seeds, *columns]


def _hash_windows(length: int, batches: Batches) -> Iterator[list]:
    for batch in batches:
        words = TokenizedTexts.of(batch["text"])
        starts = np.flatnonzero(_count_remaining_words(words) >= length)
        *columns, byte_starts, byte_ends = _span_columns(
            batch, words, words.hashes(), starts, starts + length
        )
        base_offsets = batch["offset"].to_numpy()[
            offsets_to_group_ids(words.text_words)[starts]
        ]
        yield [*columns, byte_starts + base_offsets, byte_ends + base_offsets]


def _count_remaining_words(words: TokenizedTexts) -> np.ndarray:
    """Count the words from each word (inclusive) to the end of its text."""
    return words.text_words[offsets_to_group_ids(words.text_words) + 1] - np.arange(
        len(words.starts)
    )


def _group_windows_by_seed(
    hashes: np.ndarray, window_starts: np.ndarray, length: int
) -> tuple[np.ndarray, ...]:
    """Group adjacent windows by seed; return each group's seed and start and end word indices."""
    # Any seed size finds the same duplicates. Shorter seeds match by chance; longer ones add rows.
    ngram_size = max(length // 3, 1)
    ngram_hashes = hashes
    for offset in range(1, ngram_size):
        ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + hashes[offset:]

    num_windows = len(hashes) - length + 1
    min_hashes = ngram_hashes[:num_windows].copy()
    seed_offsets = np.zeros(num_windows, np.int32)
    for offset in range(1, length - ngram_size + 1):
        candidates = ngram_hashes[offset : offset + num_windows]
        np.putmask(seed_offsets, candidates < min_hashes, offset)
        np.minimum(min_hashes, candidates, out=min_hashes)
    group_offsets = run_offsets(window_starts + seed_offsets[window_starts])
    first_starts = window_starts[group_offsets[:-1]]
    last_starts = window_starts[group_offsets[1:] - 1]
    return min_hashes[first_starts].view(np.int64), first_starts, last_starts + length


def _span_columns(
    batch: pa.RecordBatch,
    words: TokenizedTexts,
    hashes: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> list:
    """Build the `_SPAN_SCHEMA` columns, using the first half of each span's digest as its seed."""
    view = memoryview(hashes)
    digests = map(
        xxhash.xxh3_128_digest,
        (view[a:b] for a, b in zip(starts.tolist(), ends.tolist())),
    )
    digest_halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
    text_indices = offsets_to_group_ids(words.text_words)[starts]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    return [
        digest_halves[:, 0],
        digest_halves[:, 1],
        batch["doc_id"].take(text_indices),
        batch["text_hash"].take(text_indices),
        words.starts[starts] - words.text_bytes[text_indices],
        np.minimum(next_word_starts, words.text_bytes[text_indices + 1])
        - words.text_bytes[text_indices],
    ]


def _merge_ranges(ranges: Column) -> Column:
    """Merge overlapping or adjacent ranges.

    Sorting starts and ends independently covers the same bytes and eliminates nested ranges.
    """

    def merge_sorted(pairs: Column) -> Column:
        opening = F.filter(
            pairs, lambda x, i: (i == 0) | (x["start"] > get(pairs, i - 1)["end"])
        )
        closing = F.filter(
            pairs,
            lambda x, i: (i == size(pairs) - 1)
            | (x["end"] < get(pairs, i + 1)["start"]),
        )
        return _zip_ranges(opening["start"], closing["end"])

    return let(
        _zip_ranges(sort_array(ranges["start"]), sort_array(ranges["end"])),
        merge_sorted,
    )


def _zip_ranges(starts: Column, ends: Column) -> Column:
    return zip_with(starts, ends, lambda a, b: struct(a.alias("start"), b.alias("end")))


def _remove_ranges(ranges: Column) -> Column:
    def concat_remaining_text(data: Column) -> Column:
        starts = concat(array(lit(0)), ranges["end"])
        ends = concat(ranges["start"], array(F.length(data)))
        segments = zip_with(
            starts, ends, lambda a, b: substring(data, a + 1, b - a).cast("string")
        )
        return array_join(segments, "")

    return let(col("text").cast("binary"), concat_remaining_text)
