"""Test the corpus pipeline end to end, running each stage on the previous stage's output."""

from collections import Counter

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from martwright.llm.execution import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_extra_columns_unchanged,
    make_corpus_df,
    generate_text,
)
from tests.support import assert_same_rows, rows

PIPELINE_INPUT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long"
)


def test_each_stage_transforms_rows_and_preserves_columns(spark, piece_file):
    original = generate_text("original", 200)
    passage = generate_text("passage", 56)
    texts = {
        **dict(enumerate(EDGE_CASE_TEXTS)),
        20: original,
        21: original,
        22: f"{original} more",
        30: f"{passage} {generate_text(30, 80)}",
        31: f"{passage} {generate_text(31, 80)}",
        32: passage,
        None: generate_text("no id", 20_000),
        **{n: generate_text(n, 80) for n in range(100, 160)},
    }
    records = [
        (n, text, None, "rare" if n else None, len(text or ""))
        for n, text in texts.items()
    ]
    output_columns = ("removed", "epoch", "position", "rejected_by")
    docs_df = make_corpus_df(spark, records + records[-1:], PIPELINE_INPUT_SCHEMA)
    docs_df = docs_df.selectExpr("*", *(f"7 AS {name}" for name in output_columns))
    results = [docs_df]
    for _, stage in corpus_pipeline.PIPELINE_STAGES:
        results.append(materialize(stage(spark, results[-1], "")))
    _, filtered_df, deduplicated_df, spans_removed_df, mixed_df, encoded_df = results

    def count_ids(df):
        return Counter(doc_id for (doc_id,) in rows(df, "doc_id"))

    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    assert count_ids(docs_df) - count_ids(filtered_df) == Counter(
        range(len(EDGE_CASE_TEXTS))
    )
    assert count_ids(filtered_df) - count_ids(deduplicated_df) == Counter([21, 22, 159])
    assert count_ids(deduplicated_df) - count_ids(spans_removed_df) == Counter([32])
    assert rows(spans_removed_df.exceptAll(deduplicated_df), "text", "n_chars") == [
        (generate_text(31, 80), len(generate_text(31, 80)))
    ]
    assert max(count_ids(mixed_df).values()) > 1
    assert rows(mixed_df.select(*output_columns).distinct()) == [
        (7,) * len(output_columns)
    ]
    assert_extra_columns_unchanged(mixed_df)
    model = SentencePieceProcessor(model_file=piece_file)
    decoded = [
        (doc_id, model.decode(token_ids))
        for doc_id, token_ids in rows(encoded_df, "doc_id", "ids")
    ]
    assert_same_rows(mixed_df.select("doc_id", "text"), decoded)
    assert_same_rows(encoded_df.select("doc_id", "decoded"), decoded)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_corpus_df(spark, [], PIPELINE_INPUT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (encoded_df.columns, rows(encoded_df)) == (
        ["doc_id", "ids", "decoded", "n_tokens"],
        [],
    )
