"""Detect license notices and SPDX tags in documents.

A single Aho-Corasick automaton matches all notice phrases and the tag keyword, so each text is
scanned once regardless of the number of phrases. No shuffle is required.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.columns import text_or_empty
from martwright.llm.execution import with_computed_columns
from martwright.llm.license_expressions import RESTRICTION_SCORES, UNKNOWN, evaluate

# Standard names of the four most common licenses, mapped to their families.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# The base phrases plus other license names and the opening words of well-known license texts.
NOTICE_PHRASES = {
    **BASE_PHRASES,
    "all rights reserved": "all-rights-reserved",
    "bsd license": "bsd",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc by sa": "cc-by-sa",
    "cc0 1 0": "public-domain",
    "creative commons attribution": "cc-by",
    "creative commons attribution noderivatives": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution sharealike": "cc-by-sa",
    "eclipse public license": "epl",
    "gnu affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "gnu lesser general public license": "lgpl",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "released into the public domain": "public-domain",
}

TAG_PHRASE = "spdx license identifier"

_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_SEPARATORS_TO_SPACES = bytes(
    value if _WORD_PATTERN.match(bytes([value])) else 32 for value in range(256)
)
_TAG_VALUE_PATTERN = re.compile(rb"[ \t:]*([0-9A-Za-z.+:() \t-]*)")

_NOTICE_TYPE = pa.struct(
    {"word": pa.int64(), "phrase": pa.string(), "label": pa.string()}
)
_FINDINGS_SCHEMA = pa.schema(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(_NOTICE_TYPE),
        "expressions": pa.list_(pa.string()),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)


def scan_licenses(
    docs: DataFrame, phrases: Mapping[str, str] = NOTICE_PHRASES
) -> DataFrame:
    """Scan the full text of each row for licenses and add the findings as columns.

    Words are runs of digits, letters and non-ASCII characters. Matching ignores ASCII case.

    - `n_words`: the number of words.
    - `notices`: every phrase match, including overlapping ones, with the zero-based index of its
      first `word`, the `phrase` and its `label`.
    - `expressions`: the value of each `SPDX-License-Identifier` tag.
    - `labels`: the sorted distinct labels from both. An unparseable expression is `unknown`.
    - `restriction`: the highest score of any notice or expression, from 0 to 1; 0 if none exist.

    A null or empty text has no words and no findings. Duplicate rows are kept. Existing columns
    with the names above are replaced; all others pass through unchanged, including nulls.
    """
    text = text_or_empty().cast("binary")
    return with_computed_columns(
        docs, text, partial(_LicenseScanner, dict(phrases)), _FINDINGS_SCHEMA
    )


class _LicenseScanner:
    def __init__(self, phrases: dict[str, str]) -> None:
        self._automaton = ahocorasick.Automaton()
        for phrase, label in {**phrases, TAG_PHRASE: None}.items():
            words = _tokenize(phrase.encode())
            self._automaton.add_word(
                _pad_with_spaces(words), (len(words), phrase, label)
            )
        self._automaton.make_automaton()

    def __call__(self, texts: pa.Array) -> list[list]:
        findings = [self._scan(text) for text in texts.to_pylist()]
        return [
            [finding[name] for finding in findings] for name in _FINDINGS_SCHEMA.names
        ]

    def _scan(self, text: bytes) -> dict:
        words = _tokenize(text)
        matches = sorted(self._places(_pad_with_spaces(words)))
        notices = [match for match in matches if match[1] != TAG_PHRASE]
        tag_indices = [
            word_index for word_index, phrase, _ in matches if phrase == TAG_PHRASE
        ]
        expressions = _extract_tag_values(text, tag_indices) if tag_indices else []

        labels = {label for _, _, label in notices}
        restrictions = [
            RESTRICTION_SCORES.get(label, RESTRICTION_SCORES[UNKNOWN])
            for label in labels
        ]
        for expression in set(expressions):
            try:
                terms = evaluate(expression)
            except ValueError:
                terms = evaluate(UNKNOWN)
            labels |= terms.families
            restrictions.append(terms.restriction)
        return {
            "n_words": len(words),
            "notices": notices,
            "expressions": expressions,
            "labels": sorted(labels),
            "restriction": max(restrictions, default=0.0),
        }

    def _places(self, padded_text: str) -> Iterator[tuple[int, str, str | None]]:
        prev_end = word_count = 0
        for end, (phrase_length, phrase, label) in self._automaton.iter(padded_text):
            word_count += padded_text.count(" ", prev_end, end)
            prev_end = end
            yield word_count - phrase_length, phrase, label


def _tokenize(text: bytes) -> list[bytes]:
    return text.lower().translate(_SEPARATORS_TO_SPACES).split()


def _pad_with_spaces(words: list[bytes]) -> str:
    """Join words with a space on both sides of each, so that phrases match whole words only."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _extract_tag_values(text: bytes, tag_indices: list[int]) -> list[str]:
    """Extract the value of the tag at each word index, up to the end of line or the next tag."""
    spans = [word.span() for word in _WORD_PATTERN.finditer(text)]
    starts = [spans[index + TAG_PHRASE.count(" ")][1] for index in tag_indices]
    ends = [*(spans[index][0] for index in tag_indices[1:]), len(text)]
    return [
        _TAG_VALUE_PATTERN.match(text, *span)[1].decode().strip(" \t-")
        for span in zip(starts, ends)
    ]
