"""Test that temperature-based source mixing meets its entropy targets and token budgets."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from martwright.llm.mixing import MixTarget, mix_sources
from tests.llm.corpora import CONFLICTING_COLUMNS, make_corpus_df, make_edge_case_rows
from tests.support import assert_same_rows, rows

SOURCED_DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def compute_expected_weights(sizes, target):
    raw_weights = np.array(sizes, float) ** target.exponent(Counter(sizes))
    return raw_weights / raw_weights.sum()


def test_exponent_meets_target_entropy():
    weights = compute_expected_weights(
        [9000, 500, 500, 300], MixTarget(entropy=0.8, max_epochs=100)
    )
    assert -(weights @ np.log(weights)) == pytest.approx(0.8 * math.log(4))


def test_max_epochs_overrides_target_entropy():
    weights = compute_expected_weights(
        [9000, 990, 10], MixTarget(entropy=1, max_epochs=3, budget=2)
    )
    assert weights[-1] * 2 * 10_000 / 10 == pytest.approx(3)


def test_weights_are_unchanged_when_target_entropy_is_already_met():
    assert compute_expected_weights([40, 60], MixTarget(entropy=0.5)) == pytest.approx(
        [0.4, 0.6]
    )
    assert compute_expected_weights([7], MixTarget()) == [1]


@pytest.mark.usefixtures("large_table_plans")
def test_each_source_meets_token_budget_in_permuted_blocks(spark):
    sources = ["big"] * 3000 + ["small"] * 200 + [None] * 100
    records = [(n, "word " * (1 + n % 20), source) for n, source in enumerate(sources)]
    source_tokens = Counter()
    for _, text, source in records:
        source_tokens[source] += len(text.split())
    target = MixTarget(entropy=0.7, budget=0.9)
    budgets = (
        compute_expected_weights(list(source_tokens.values()), target)
        * 0.9
        * source_tokens.total()
    )

    mixed_df = mix_sources(
        make_corpus_df(spark, records, SOURCED_DOCUMENT_SCHEMA),
        target,
        block_tokens=200,
    )
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()
    sampled_tokens = Counter()
    epochs = defaultdict(list)
    blocks = defaultdict(set)
    for row in mixed_df.orderBy("position").collect():
        sampled_tokens[row.source] += len(row.text.split())
        epochs[row.source, row.doc_id].append(row.epoch)
        blocks[row.source, row.epoch, row.position].add(row.doc_id)
        assert 0 <= row.position <= 1

    for (source, size), budget in zip(source_tokens.items(), budgets):
        assert sampled_tokens[source] == pytest.approx(budget, abs=10.5)
        epoch_sequences = {
            tuple(doc_epochs)
            for (doc_source, _), doc_epochs in epochs.items()
            if doc_source == source
        }
        assert epoch_sequences <= {
            tuple(range(int(budget / size) + extra)) for extra in (0, 1)
        }
    first_epoch, second_epoch = (
        [docs for key, docs in blocks.items() if key[:2] == (None, n)] for n in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(map(sorted, first_epoch)) == sorted(
        map(sorted, second_epoch)
    )


def test_edge_case_rows_in_balanced_corpus_are_sampled_once(spark):
    records = [(*record, "only") for record in make_edge_case_rows()]
    docs = make_corpus_df(
        spark, [*records, (7, None, "without tokens")], SOURCED_DOCUMENT_SCHEMA
    )
    mixed_df = mix_sources(docs.withColumn("epoch", lit("stale"))).drop("position")
    assert_same_rows(
        mixed_df, [(*record, *CONFLICTING_COLUMNS, 0) for record in records]
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(mix_sources(make_corpus_df(spark, [], SOURCED_DOCUMENT_SCHEMA))) == []
