"""Exact token counts from a trained tokenizer, in one pass and without a shuffle.

An encoder uses about 100x its input size in memory and slows down on long inputs. Texts are
therefore split into segments at boundaries that no token can span, and the segments are encoded in
batches balanced by byte size. Only the counts are returned from the Python workers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from martwright.llm.arrays import balanced_batches, group_sums, sizes_to_offsets
from martwright.llm.columns import text_or_empty
from martwright.llm.execution import with_computed_columns
from martwright.llm.tokenizer_files import (
    load_json_tokenizer,
    load_sentencepiece_model,
    can_split_at_markers,
    can_split_at_spaces,
)

_SPACE_BETWEEN_LETTERS = re.compile(r"(?<=[^\W\d_]) (?=[^\W\d_])")


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    segment_chars: int = 2048,
    batch_bytes: int = 256 << 10,
) -> DataFrame:
    """Add `n_tokens` to every row, excluding BOS, EOS and other automatically added tokens.

    `tokenizer_file` is a SentencePiece `.model` or a tokenizers `.json` on the submitting machine.
    Null or empty text has 0 tokens, and long texts are never truncated; a text with no safe split
    point is encoded as one segment. Duplicate rows are kept. Other columns pass through, nulls
    included; an existing `n_tokens` is replaced.
    """
    path = Path(tokenizer_file)
    encoder_classes = {".model": _SentencePieceEncoder, ".json": _JsonEncoder}
    if path.suffix not in encoder_classes:
        raise ValueError(f"{path.name} is neither a .model nor a .json tokenizer")
    encoder_factory = partial(encoder_classes[path.suffix], path.read_bytes())
    return with_computed_columns(
        docs,
        make_valid_utf8(text_or_empty()),
        lambda: partial(
            _count_batch_tokens, encoder_factory(), segment_chars, batch_bytes
        ),
        pa.schema({"n_tokens": pa.int64()}),
    )


class _SentencePieceEncoder:
    # The model prepends a marker to each segment, which replaces the space at the split point.
    dropped_at_cut = 1

    def __init__(self, content: bytes) -> None:
        self._model = load_sentencepiece_model(content)
        self.may_cut = can_split_at_markers(self._model)

    def lengths(self, segments: list[str]) -> Iterator[int]:
        return map(len, self._model.encode(segments))


class _JsonEncoder:
    dropped_at_cut = 0

    def __init__(self, content: bytes) -> None:
        self._tokenizer = load_json_tokenizer(content)
        self.may_cut = can_split_at_spaces(self._tokenizer)

    def lengths(self, segments: list[str]) -> Iterator[int]:
        return map(
            len, self._tokenizer.encode_batch_fast(segments, add_special_tokens=False)
        )


def _count_batch_tokens(
    encoder: _SentencePieceEncoder | _JsonEncoder,
    segment_chars: int,
    batch_bytes: int,
    texts: pa.Array,
) -> list[np.ndarray]:
    segments_by_text = [
        list(_iter_segments(text, encoder, segment_chars)) for text in texts.to_pylist()
    ]
    segments = list(chain.from_iterable(segments_by_text))
    token_counts = np.zeros(len(segments), np.int64)
    for batch in balanced_batches(
        [len(segment.encode()) for segment in segments], batch_bytes
    ):
        token_counts[batch] = list(encoder.lengths(segments[batch]))
    return [
        group_sums(
            token_counts, sizes_to_offsets([len(parts) for parts in segments_by_text])
        )
    ]


def _iter_segments(
    text: str, encoder: _SentencePieceEncoder | _JsonEncoder, min_chars: int
) -> Iterator[str]:
    start = 0
    while encoder.may_cut and (
        boundary := _SPACE_BETWEEN_LETTERS.search(text, start + min_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start() + encoder.dropped_at_cut
    yield text[start:]
