"""Test the quality rule cascade. The low-quality texts are synthetic."""

import random

import duckdb
import pytest
from pyspark.sql.functions import isnull, lit, octet_length, raise_error

from martwright.llm import queries
from martwright.llm.quality_rules import (
    QualityRule,
    RuleProfile,
    first_failed_rule,
    judge_documents,
    keep_good_documents,
    profile_rules,
    repeated_windows,
    too_few_words,
)
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, rows

PLAIN_TEXT = "The quick brown fox jumps over one lazy dog today"


def assert_verdicts_match_sql(spark, folder, file_pattern):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM read_parquet('{folder}/{file_pattern}')"
    )
    verdicts_df = queries.quality_verdicts(spark, folder)
    assert "Python" not in verdicts_df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(
        verdicts_df, connection.sql(queries.QUALITY_VERDICTS_SQL).fetchall()
    )


def test_verdicts_match_reference_sql_on_sample_corpus(spark, sample_folder):
    assert_verdicts_match_sql(spark, sample_folder, "documents.parquet")


def test_verdicts_match_reference_sql_on_edge_cases(spark, tmp_path):
    rng = random.Random(3)
    fragments = ["a ", "b ", "a\n", "É\t", "\n", " \n", "|", "7"]
    texts = ("".join(rng.choices(fragments, k=rng.randint(1, 90))) for _ in range(300))
    records = [*make_edge_case_rows(), *enumerate(texts, 1000)]
    make_corpus_df(spark, records).select("doc_id", "text").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert_verdicts_match_sql(spark, str(tmp_path), "documents.parquet/*.parquet")


def test_low_quality_texts_are_rejected_by_expected_rule(spark):
    cases = {
        PLAIN_TEXT: None,
        f" {PLAIN_TEXT} ": None,
        generate_text(1, 20_000): None,
        None: "too_few_words",
        PLAIN_TEXT.removesuffix("today"): "too_few_words",
        f"{PLAIN_TEXT} {PLAIN_TEXT}": "repeated_windows",
        " ".join(word for word in PLAIN_TEXT.split() for _ in range(3)): "stuttering",
        " ".join(word * 5 for word in PLAIN_TEXT.split()): "overlong_words",
        PLAIN_TEXT + "\nmenu" * 4: "duplicate_lines",
        PLAIN_TEXT.replace(" ", " | "): "symbol_heavy",
        PLAIN_TEXT.upper(): "shouting",
        " ".join(map(str, range(100, 120))): "digit_heavy",
    }
    docs_df = make_corpus_df(spark, list(enumerate(cases))).withColumn(
        "rejected_by", lit("nobody")
    )
    assert dict(rows(judge_documents(docs_df), "text", "rejected_by")) == cases
    filtered_df = keep_good_documents(docs_df)
    assert sorted(rows(filtered_df, "doc_id", "rejected_by")) == [
        (n, "nobody") for n in range(3)
    ]
    assert_extra_columns_unchanged(filtered_df)


def test_rules_short_circuit_after_first_rejection(spark):
    raising_rule = QualityRule("trap", lambda text: raise_error(text).cast("boolean"))
    docs_df = make_corpus_df(spark, [(1, "short")]).repartition(1)
    assert rows(docs_df.select(first_failed_rule([too_few_words(), raising_rule]))) == [
        ("too_few_words",)
    ]


def test_profile_measures_costs_and_rejections(spark):
    cheap = QualityRule("short", lambda text: octet_length(text) < 9)
    expensive = repeated_windows()
    records = [(n, generate_text(n, 3000) if n % 2 else "short") for n in range(60)]
    profile = profile_rules(
        make_corpus_df(spark, records).repartition(2), [expensive, cheap]
    )
    assert profile.failures == {frozenset(): 30, frozenset([cheap]): 30}
    assert profile.costs[expensive] > profile.costs[cheap] > 0
    assert profile.best_order() == [cheap, expensive]


def test_best_order_ignores_rows_rejected_by_earlier_rules():
    first, redundant, disjoint, noop = (QualityRule(name, isnull) for name in "abcd")
    failures = {
        frozenset([first, redundant]): 50,
        frozenset([disjoint]): 10,
        frozenset(): 40,
    }
    profile = RuleProfile({noop: 90, redundant: 11, disjoint: 20, first: 10}, failures)
    assert profile.best_order() == [first, disjoint, redundant, noop]


@pytest.mark.parametrize("operator", [judge_documents, keep_good_documents])
def test_empty_table_returns_no_rows(spark, operator):
    assert rows(operator(make_corpus_df(spark, []))) == []
