"""Test repeated span removal against a brute-force baseline."""

import random
import re

import pytest

from martwright.llm.repeated_spans import SpanRule, remove_repeated_spans
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, rows


def brute_force_sentence_spans(records, rule):
    seen = set()
    for doc_id, text in records:
        sentences = re.findall(r"\S.*?(?:[.!]\s+|\n\s*|\Z)", text)
        duplicate_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 1, len(sentences) + 1):
                span = tuple(
                    tuple(sentence.split()) for sentence in sentences[start:end]
                )
                word_count = sum(map(len, span))
                meets_minimums = (
                    len(span) >= rule.sentences and word_count >= rule.min_words
                )
                if (meets_minimums or word_count >= rule.long_words) and span in seen:
                    duplicate_indices.update(range(start, end))
                seen.add(span)
        yield doc_id, "".join(
            sentence
            for n, sentence in enumerate(sentences)
            if n not in duplicate_indices
        )


@pytest.mark.usefixtures("large_table_plans")
def test_sentence_span_removal_matches_brute_force(spark):
    rng = random.Random(5)
    sentences = [
        "Ja. ",
        "Nö!  ",
        "Ab cd. ",
        "Éf  gh ij.\n",
        "k l m n o p. ",
        "Heading\n\n",
        "q r s t. ",
    ]
    records = [
        (n, "".join(rng.choices(sentences, k=rng.randint(1, 14)))) for n in range(250)
    ]
    rule = SpanRule(sentences=3, min_words=6, long_words=9)
    result_df = remove_repeated_spans(make_corpus_df(spark, records), rule)
    assert_same_rows(
        result_df.select("doc_id", "text"), brute_force_sentence_spans(records, rule)
    )


def test_keeps_only_first_occurrence_of_repeated_passage(spark):
    passage = generate_text("passage", 56)
    sentence = generate_text("one", 60).replace(".", "")
    unique = [generate_text(n, 16) for n in range(5)]
    cases = [
        ((203, f"{unique[0]} {passage} {unique[1]}"), f"{unique[0]} {unique[1]}"),
        ((201, f"{unique[2]} {passage}"), f"{unique[2]} {passage}"),
        ((None, passage), ""),
        (
            (204, f"{sentence}\n{unique[3]} {sentence}\n{unique[4]}"),
            f"{sentence}\n{unique[3]} {unique[4]}",
        ),
        ((205, "Yes. No. Maybe. Yes. No. Maybe."), "Yes. No. Maybe. Yes. No. Maybe."),
    ]
    result_df = remove_repeated_spans(
        make_corpus_df(spark, make_edge_case_rows() + [record for record, _ in cases])
    )
    expected = make_edge_case_rows() + [(doc_id, text) for (doc_id, _), text in cases]
    assert_same_rows(result_df.select("doc_id", "text"), expected)
    start = len(unique[0]) + 1
    assert rows(result_df.filter("doc_id = 203"), "removed") == [
        ([(start, start + len(passage) + 1)],)
    ]
    assert_extra_columns_unchanged(result_df)


@pytest.mark.parametrize("stops", [(), (25,), (12, 37)])
def test_removes_entire_passage_starting_and_ending_mid_sentence(spark, stops):
    passage = " ".join(f"wörd{n}" + "." * (n in stops) for n in range(51))
    first_doc = (1, f"It opens with {passage} and closes.")
    result_df = remove_repeated_spans(
        make_corpus_df(spark, [first_doc, (2, f"Thén {passage} once more.")])
    )
    assert_same_rows(
        result_df.select("doc_id", "text"), [first_doc, (2, "Thén once more.")]
    )
    assert rows(result_df.filter("doc_id = 2"), "removed") == [
        ([(6, 7 + len(passage.encode()))],)
    ]


def brute_force_word_windows(records, window_size):
    seen = set()
    for doc_id, text in records:
        words, duplicate_indices = text.split(), set()
        for start in range(len(words) - window_size + 1):
            window = tuple(words[start : start + window_size])
            if window in seen:
                duplicate_indices.update(range(start, start + window_size))
            seen.add(window)
        words_with_whitespace = re.findall(r"\S+\s*", text)
        yield doc_id, "".join(
            word
            for n, word in enumerate(words_with_whitespace)
            if n not in duplicate_indices
        )


@pytest.mark.usefixtures("large_table_plans")
@pytest.mark.parametrize("rule", [SpanRule(), SpanRule(long_words=7)])
def test_word_window_removal_matches_brute_force(spark, rule):
    rng = random.Random(8)
    sources = [
        generate_text(size, 3000, size).replace(".", "é").split()
        for size in (1, 2, 4, 5000)
    ]
    records = []
    for doc_id in range(250):
        words = []
        for source in rng.choices(sources, k=rng.randint(1, 4)):
            start = rng.randrange(len(source))
            words += source[start : start + rng.randint(1, 70)]
        records.append(
            (doc_id, "".join(word + rng.choice([" ", " \t"]) for word in words))
        )
    result_df = remove_repeated_spans(make_corpus_df(spark, records[::-1]), rule)
    assert_same_rows(
        result_df.select("doc_id", "text"),
        brute_force_word_windows(records, rule.long_words),
    )


@pytest.mark.parametrize("records", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_is_unchanged(spark, records):
    result_df = remove_repeated_spans(make_corpus_df(spark, records))
    assert_same_rows(result_df.select("doc_id", "text"), records)
