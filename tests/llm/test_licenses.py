"""Tests for license scanning. The notices and tags here are test data and grant no license."""

import random
import re

import pytest

from martwright.llm import queries
from martwright.llm.license_expressions import RESTRICTION_SCORES, evaluate, to_postfix
from martwright.llm.licenses import BASE_PHRASES, scan_licenses
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    make_corpus_df,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, rows


def reference_findings(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
    matches = [
        (start, label)
        for phrase, label in BASE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_bounds = min(starts, default=None), max(starts, default=None)
    return len(words), len(matches), *start_bounds, ",".join(labels)


def test_phrase_matches_equal_brute_force_search(spark, tmp_path):
    rng = random.Random(2)
    fragments = [
        *BASE_PHRASES,
        "CC",
        "By",
        "MIT",
        "License",
        "licenses",
        "é",
        "İ",
        *" -_\n.\xa0  ",
    ]
    texts = ("".join(rng.choices(fragments, k=30)) for _ in range(400))
    records = [*make_edge_case_rows(), *enumerate(texts, 1000)]
    make_corpus_df(spark, records).write.parquet(f"{tmp_path}/documents.parquet")
    actual = rows(queries.license_findings(spark, str(tmp_path)))
    assert_same_rows(
        [row[:6] for row in actual],
        [(doc_id, *reference_findings(text)) for doc_id, text in records],
    )
    assert all(
        set(row[5].split(",")) - {""} <= set(row[6].split(",")) for row in actual
    )


def test_tags_and_notices_yield_labels_and_strictest_restriction(spark):
    cases = {
        "/* SPDX-License-Identifier: MIT OR GPL-2.0+ */ and more": (
            ["gpl", "mit"],
            0.1,
        ),
        "é <!-- spdx-license-identifier: CC0-1.0 -->\nAND MIT": (
            ["public-domain"],
            0.0,
        ),
        "SPDX-License-Identifier: ISC SPDX-License-Identifier: (MIT": (
            ["isc", "unknown"],
            0.8,
        ),
        "Licensed under CC BY-NC 4.0.": (["cc-by", "cc-by-nc"], 0.9),
        "SPDX-License-Identifier": (["unknown"], 0.8),
        "Submit licenses": ([], 0.0),
    }
    scanned_df = scan_licenses(
        make_corpus_df(spark, list(enumerate(cases))).selectExpr("*", "0 AS labels")
    )
    assert {
        row.text: (row.labels, row.restriction) for row in scanned_df.collect()
    } == cases
    assert_extra_columns_unchanged(scanned_df)


def test_to_postfix_respects_operator_precedence():
    assert to_postfix("a OR b AND c WITH d") == "a b c d with and or".split()
    assert to_postfix("(a or b) and c and d") == "a b or c and d and".split()
    assert to_postfix("(" * 5000 + "a" + ")" * 5000) == ["a"]


@pytest.mark.parametrize(
    ("expression", "as_strict_as"),
    [
        ("MIT AND GPL-3.0-only", "gpl"),
        ("MIT OR GPL-3.0-only AND CC-BY-NC-4.0", "mit"),
        ("(MIT OR GPL-3.0-only) AND CC-BY-NC-4.0", "cc-by-nc"),
        ("GPL-2.0 WITH Classpath-exception-2.0", "lgpl"),
        ("Apache-2.0 WITH LLVM-exception", "apache"),
        ("Mitre-1.0", "unknown"),
    ],
)
def test_evaluate_returns_expected_restriction_score(expression, as_strict_as):
    assert evaluate(expression).restriction == RESTRICTION_SCORES[as_strict_as]


@pytest.mark.parametrize(
    "expression", ["", "MIT OR", "AND MIT", "(MIT", "()", "(a OR b) WITH c"]
)
def test_evaluate_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate(expression)


def test_empty_input_returns_no_rows(spark):
    assert rows(scan_licenses(make_corpus_df(spark, []))) == []
