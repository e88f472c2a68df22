"""Test the toxicity model trained on document-level labels. The insults are made-up words."""

import math

import pytest

from martwright.llm import queries
from martwright.llm.toxicity import train_toxicity_model
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import rows

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def training(spark):
    def make_text(n):
        insult = ("You Blorg.", "Such a snarf!")[n % 2] * (n % 5 == 0)
        return f"{generate_text(n, 40, 300)} {insult} You there. Such a day. {generate_text(-n, 40, 300)}"

    doc_ids = range(1000, 1300)
    labels = [(n, int(n % 5 == 0)) for n in doc_ids]
    edge_case_labels = [
        (None, 1),
        (0, 1),
        (1, 0),
        (3, None),
        (100, 0),
        (100, 0),
        (1000, 0),
        (-1, 1),
    ]
    docs_df = make_corpus_df(
        spark, [*make_edge_case_rows(), *((n, make_text(n)) for n in doc_ids)]
    )
    return docs_df, make_corpus_df(spark, labels + edge_case_labels, LABEL_SCHEMA)


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def test_locates_toxic_sentence_in_long_document(spark, model):
    text = f"{generate_text('a', 20_000, 300)} Ö, what a BLORG\n{generate_text('b', 80, 300)}"
    scored_df = model.score(make_corpus_df(spark, [(1, text)]))
    ((toxicity, offending),) = rows(scored_df, "toxicity", "offending")
    assert toxicity > 0.9
    assert [(sentence.number, sentence.text) for sentence in offending] == [
        (2500, "Ö, what a BLORG")
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    records = [*make_edge_case_rows(), (200, 'A snarf. "Fine." Good?')]
    scored_df = model.score(
        make_corpus_df(spark, records).selectExpr("*", "'' AS toxicity"), 0
    )
    scored_rows = scored_df.collect()
    assert len(scored_rows) == len(records)
    for row in scored_rows:
        non_toxic_prob = math.prod(1 - sentence.score for sentence in row.offending)
        assert row.toxicity == pytest.approx(1 - non_toxic_prob, abs=1e-9)
        assert bool(row.offending) == bool((row.text or "").encode().split())
    assert_extra_columns_unchanged(scored_df)


def test_predicts_held_out_labels(spark, full_folder):
    labels_df = queries.read_table(spark, full_folder, "labels")
    scored_df = queries.toxicity_scores(spark, full_folder).join(labels_df, "doc_id")
    held_out = scored_df.where("held_out").toPandas()
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.8
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.01


def test_training_sample_respects_size_limits(training):
    assert len(train_toxicity_model(*training, max_bytes=600).features) == 0
    assert len(train_toxicity_model(*training, max_documents=1).features) == 0


def test_training_and_scoring_handle_empty_tables(spark):
    model = train_toxicity_model(
        make_corpus_df(spark, []), make_corpus_df(spark, [], LABEL_SCHEMA)
    )
    assert rows(model.score(make_corpus_df(spark, []))) == []
    assert (
        rows(model.score(make_corpus_df(spark, [(1, "You blorg.")])), "toxicity")[0][0]
        < 0.01
    )
