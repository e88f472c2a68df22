"""A cascade of quality rules that short-circuits at the first rule to reject a document.

Rules are profiled on a sample, and those with the most rejections per unit of cost run first. The
sample only affects evaluation order: an accepted document has passed every rule. All rules are
Spark SQL expressions, and no documents are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    java_method,
    length,
    lit,
    size,
    split,
    when,
)

from martwright.llm import text_measures as measure
from martwright.llm.columns import let, text_or_empty, split_words


@dataclass(frozen=True)
class QualityRule:
    """A named rule whose `rejects` predicate takes non-null text and is true if the text fails."""

    name: str
    rejects: Callable[[Column], Column]


def too_few_words(min_words: int = 10) -> QualityRule:
    """Reject texts with fewer than `min_words` words, splitting only as far as needed."""

    def rejects(text: Column) -> Column:
        return (
            size(array_remove(split(text, r"[\x20\x09-\x0D]+", min_words + 1), ""))
            < min_words
        )

    return QualityRule("too_few_words", rejects)


def repeated_windows(percent: int = 20) -> QualityRule:
    """Reject texts where more than `percent` of the words are in repeated 5-grams."""
    return _word_share_rule("repeated_windows", measure.repeated_window_words, percent)


def consecutive_repeats(percent: int = 50) -> QualityRule:
    """Reject texts where more than `percent` of the words repeat the previous word."""
    return _word_share_rule("stuttering", measure.stutters, percent)


def overlong_words(max_mean_chars: int = 15) -> QualityRule:
    """Reject texts whose mean word length is too high, such as encoded data and URL lists."""
    return _word_share_rule("overlong_words", measure.word_chars, 100 * max_mean_chars)


def duplicate_lines(percent: int = 50) -> QualityRule:
    """Reject texts where more than `percent` of the non-blank lines duplicate an earlier line."""

    def exceeds_threshold(lines: Column) -> Column:
        return exceeds_percent(measure.count_duplicates(lines), percent, size(lines))

    return QualityRule(
        "duplicate_lines",
        lambda text: let(measure.non_blank_lines(text), exceeds_threshold),
    )


def symbol_heavy(percent: int = 2) -> QualityRule:
    """Reject texts with more than `percent` symbol characters, such as keyword lists and markup."""
    return _char_share_rule("symbol_heavy", measure.symbols, percent)


def uppercase_heavy(percent: int = 40) -> QualityRule:
    """Reject texts where more than `percent` of the characters are uppercase."""
    return _char_share_rule("shouting", measure.capitals, percent)


def digit_heavy(percent: int = 50) -> QualityRule:
    """Reject texts with more than `percent` digit characters, such as tables and logs."""
    return _char_share_rule("digit_heavy", measure.digits, percent)


def exceeds_percent(count: Column, percent: int, total: Column) -> Column:
    """Check whether `count` exceeds `percent` of `total`, using exact integer arithmetic."""
    return 100 * count.cast("long") > percent * total.cast("long")


def _word_share_rule(
    name: str, count_fn: Callable[[Column], Column], percent: int
) -> QualityRule:
    def exceeds_threshold(words: Column) -> Column:
        return exceeds_percent(count_fn(words), percent, size(words))

    return QualityRule(name, lambda text: let(split_words(text), exceeds_threshold))


def _char_share_rule(
    name: str, count_fn: Callable[[Column], Column], percent: int
) -> QualityRule:
    return QualityRule(
        name, lambda text: exceeds_percent(count_fn(text), percent, length(text))
    )


STYLE_RULES = (
    consecutive_repeats(),
    overlong_words(),
    duplicate_lines(),
    symbol_heavy(),
    uppercase_heavy(),
    digit_heavy(),
)
DEFAULT_RULES = (too_few_words(), repeated_windows(), *STYLE_RULES)


@dataclass(frozen=True)
class RuleProfile:
    """Sample statistics: nanoseconds spent per rule and document counts per set of failed rules."""

    costs: Mapping[QualityRule, float]
    failures: Mapping[frozenset[QualityRule], int]

    def best_order(self) -> list[QualityRule]:
        """Order rules greedily by rejections per cost among documents that pass earlier rules."""
        ordered_rules: list[QualityRule] = []

        def rejections_per_cost(rule: QualityRule) -> float:
            remaining_failures = (
                rules for rules in self.failures if rules.isdisjoint(ordered_rules)
            )
            rejected_count = sum(
                self.failures[rules] for rules in remaining_failures if rule in rules
            )
            # Smooth by 0.5 so that rules with no rejections are ordered cheapest first.
            return (rejected_count + 0.5) / max(self.costs[rule], 1)

        while remaining_rules := [
            rule for rule in self.costs if rule not in ordered_rules
        ]:
            ordered_rules.append(max(remaining_rules, key=rejections_per_cost))
        return ordered_rules


def profile_rules(
    docs: DataFrame, rules: Sequence[QualityRule], sample_rows: int = 2000
) -> RuleProfile:
    """Run and time every rule on about `sample_rows` documents sampled from the whole table.

    Timestamps are taken on the executors between rules, so costs exclude scan and scheduling time.
    """
    sample = docs.select("text").sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed=0
    )
    nano_time = java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")
    trace_exprs = [nano_time]
    for rule in rules:
        trace_exprs += [let(text_or_empty(), rule.rejects).cast("long"), nano_time]

    trace = col("trace")
    result_indices = range(1, len(trace_exprs), 2)
    outcomes = (
        sample.select(array(*trace_exprs).alias("trace"))
        .groupBy(array(*(trace[i] for i in result_indices)).alias("failed"))
        .agg(
            F.count("*").alias("docs"),
            array(*(F.sum(trace[i + 1] - trace[i - 1]) for i in result_indices)).alias(
                "costs"
            ),
        )
        .collect()
    )
    failures: dict[frozenset[QualityRule], int] = {}
    for outcome in outcomes:
        failed_rules = frozenset(compress(rules, outcome.failed))
        failures[failed_rules] = failures.get(failed_rules, 0) + outcome.docs
    costs = {
        rule: sum(row.costs[i] for row in outcomes) for i, rule in enumerate(rules)
    }
    return RuleProfile(costs, failures)


def first_failed_rule(rules: Sequence[QualityRule]) -> Column:
    """Return the name of the first rule a row's text fails, or null. Later rules are skipped."""

    def evaluate_rules(text: Column) -> Column:
        rejection_reasons = (when(rule.rejects(text), rule.name) for rule in rules)
        return coalesce(*rejection_reasons, lit(None).cast("string"))

    return let(text_or_empty(), evaluate_rules)


def judge_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = 2000,
) -> DataFrame:
    """Add `rejected_by`: the name of a failed rule, or null if the full text passes all rules.

    If several rules fail, the first in profiled order is reported. Null text is treated as empty,
    and a metric exactly at a rule's threshold passes. Duplicate rows are kept, and empty input
    returns no rows. Other columns pass through, nulls included; an existing `rejected_by` is
    replaced.
    """
    ordered_rules = profile_rules(docs, rules, sample_rows).best_order()
    return docs.withColumn("rejected_by", first_failed_rule(ordered_rules))


def keep_good_documents(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    sample_rows: int = 2000,
) -> DataFrame:
    """Return the rows that `judge_documents` accepts, with all columns unchanged."""
    ordered_rules = profile_rules(docs, rules, sample_rows).best_order()
    return docs.filter(first_failed_rule(ordered_rules).isNull())
