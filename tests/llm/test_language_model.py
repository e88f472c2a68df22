"""Test the GRU against numerical gradients and unbatched scoring, and the model against counts."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from martwright.llm import gru, queries
from martwright.llm.language_model import TrainingSettings, train_language_model
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, generate_text
from tests.support import assert_same_rows, rows

UNITS, END = 12, 2


@pytest.fixture
def network():
    untrained = gru.GRUNetwork.untrained(
        np.arange(UNITS, 0, -1) ** 3, END, hidden=3, classes=5
    )
    return replace(
        untrained,
        parameters=np.random.default_rng(0).normal(0, 0.7, len(untrained.parameters)),
    )


def generate_document(seed, length):
    return np.append(
        np.random.default_rng(seed).choice([0, 1, *range(3, UNITS)], length), END
    )


def test_backpropagation_matches_finite_differences(network):
    token_ids = np.append(generate_document(1, 5), generate_document(2, 3))
    lengths = np.array([6, 4])

    def loss(delta):
        perturbed = replace(network, parameters=network.parameters + delta)
        return -perturbed.log_probabilities(token_ids, lengths).sum()

    steps = 1e-6 * np.eye(len(network.parameters))
    numeric_grad = [(loss(step) - loss(-step)) / 2e-6 for step in steps]
    analytic_grad, _ = network.gradient(
        np.roll(token_ids, 1)[:, None], token_ids[:, None], np.zeros((3, 1))
    )
    assert analytic_grad == pytest.approx(numeric_grad, abs=1e-6)


def test_factored_softmax_sums_to_one(network):
    token_ids = np.concatenate([[5, 7, next_token, END] for next_token in range(UNITS)])
    log_p = network.log_probabilities(token_ids, np.full(UNITS, 4))
    assert np.exp(log_p[2::4]).sum() == pytest.approx(1)


def test_scores_are_independent_of_window_size_and_batching(network, monkeypatch):
    documents = [generate_document(length, length) for length in (40, 0, 7, 40)]
    unbatched = [
        network.log_probabilities(token_ids, np.array([len(token_ids)]))
        for token_ids in documents
    ]
    monkeypatch.setattr(gru, "SCORING_WINDOW_UNITS", 5)
    lengths = np.array([len(token_ids) for token_ids in documents])
    batched = network.log_probabilities(np.concatenate(documents), lengths)
    assert batched == pytest.approx(np.concatenate(unbatched))


def test_training_learns_long_range_dependencies():
    first_tokens = np.random.default_rng(0).integers(0, 2, 4000)
    token_ids = np.concatenate(
        [[token, 5, 5, 5, 5, token + 3, END] for token in first_tokens]
    )
    network = gru.GRUNetwork.untrained(np.ones(6), END, hidden=8, classes=2)
    for _ in range(4):
        network = network.trained_on(token_ids, 16, 0.1)
    log_p = network.log_probabilities(token_ids, np.full(len(first_tokens), 7))
    assert np.exp(log_p[5::7]).min() > 0.9


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), None]


@pytest.mark.usefixtures("large_table_plans")
def test_token_counts_cover_all_training_rows(spark):
    train_records = [
        *make_edge_case_rows(),
        *((n, generate_text(n, 30)) for n in range(200, 500)),
    ]
    eval_records = [*make_edge_case_rows(), (900, "TWO Spaces unseen äöü")]
    counts = Counter(
        token for _, text in train_records for token in tokenize_text(text)
    )
    denominator = counts.total() + len(counts) + 1

    def make_expected_row(doc_id, text):
        frequencies = [counts[token] for token in tokenize_text(text)]
        unigram_score = math.fsum(
            math.log10((count + 1) / denominator) for count in frequencies
        )
        return (
            doc_id,
            len(frequencies),
            sum(count > 0 for count in frequencies),
            unigram_score,
        )

    training_settings = TrainingSettings(listed_words=50, block_bytes=10_000)
    model = train_language_model(
        make_corpus_df(spark, train_records), training_settings
    )
    actual = rows(model.score(make_corpus_df(spark, eval_records), block_bytes=100))
    assert model.predictor.tokens == counts.total()
    assert_same_rows(
        [row[:4] for row in actual], [make_expected_row(*row) for row in eval_records]
    )
    assert all(-math.inf < row[4] < 0 for row in actual)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_folder):
    scores = queries.language_model_scores(spark, sample_folder).toPandas()
    held_out = scores[scores.held_out]
    assert set(scores.train_tokens) == {scores[~scores.held_out].n_tokens.sum()}
    assert (held_out.score > held_out.base_score).mean() > 0.9
    assert (held_out.score - held_out.base_score).sum() > 0.1 * held_out.n_tokens.sum()


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(make_corpus_df(spark, []))
    assert rows(model.score(make_corpus_df(spark, []))) == []
    assert rows(model.score(make_corpus_df(spark, [(1, "a b")])))[0][:4] == (
        1,
        3,
        0,
        0.0,
    )
