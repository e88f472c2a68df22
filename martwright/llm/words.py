"""Vectorised word tokenization for batches of texts."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from martwright.llm.arrays import from_binary, to_binary

WHITESPACE = b" \t\n\v\f\r"
SENTENCE_MARKS = b".!?"
CLOSING_MARKS = b"\"')]"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts.

    Word `i` is `vocabulary[codes[i]]` and spans `data[starts[i]:ends[i]]`.
    """

    data: bytes
    text_bytes: np.ndarray
    text_words: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(cls, texts: pa.Array, lower_ascii: bool = False) -> TokenizedTexts:
        """Tokenize on ASCII whitespace. `text_bytes` and `text_words` hold each text's offsets."""
        data, text_bytes = from_binary(texts)
        data = data.lower() if lower_ascii else data
        in_word = ~_byte_mask(data, WHITESPACE)
        is_word_start = in_word.copy()
        is_word_start[1:] &= ~in_word[:-1]
        text_starts = text_bytes[text_bytes < len(data)]
        is_word_start[text_starts] = in_word[text_starts]

        word_bytes = np.frombuffer(data, np.uint8)[in_word]
        offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
        encoded = to_binary(word_bytes, offsets).dictionary_encode()
        starts = np.flatnonzero(is_word_start)
        return cls(
            data=data,
            text_bytes=text_bytes,
            text_words=np.searchsorted(starts, text_bytes),
            starts=starts,
            ends=starts + np.diff(offsets),
            codes=encoded.indices.to_numpy(),
            vocabulary=encoded.dictionary,
        )

    def hashes(self, ignore_case: bool = False) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocabulary = self.vocabulary.to_pylist()
        if ignore_case:
            vocabulary = (
                word.decode(errors="replace").lower().encode() for word in vocabulary
            )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
            self.codes
        ]

    def sentence_words(self) -> np.ndarray:
        """Return the sentence boundaries as word offsets.

        A sentence ends at the end of a line or at a word ending in one of `.!?`, ignoring one
        trailing quote or bracket.
        """
        data = np.frombuffer(self.data, np.uint8)
        has_closing_mark = _byte_mask(data[self.ends - 1], CLOSING_MARKS) & (
            self.ends - self.starts > 1
        )
        is_boundary = np.ones(len(self.starts) + 1, bool)
        is_boundary[1:] = _byte_mask(
            data[self.ends - 1 - has_closing_mark], SENTENCE_MARKS
        )
        is_boundary[np.searchsorted(self.starts, np.flatnonzero(data == ord("\n")))] = (
            True
        )
        is_boundary[self.text_words] = True
        return np.flatnonzero(is_boundary)


def _byte_mask(data: bytes | np.ndarray, target_bytes: bytes) -> np.ndarray:
    table = bytes(value in target_bytes for value in range(256))
    return np.frombuffer(bytes(data).translate(table), bool)
