"""Test token counts and SentencePiece IDs against the tokenizer libraries run on unsplit text."""

import hashlib
import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from martwright.llm import pieces, queries
from martwright.llm.arrays import balanced_batches
from martwright.llm.token_counts import count_tokens
from martwright.llm.tokenizer_files import tokenizer_path
from tests.llm.corpora import (
    assert_extra_columns_unchanged,
    make_corpus_df,
    make_edge_case_rows,
)
from tests.support import assert_same_rows, rows

FRAGMENTS = [
    " ",
    "  ",
    "▁",
    "\n",
    "\r",
    "\t",
    "the",
    "ing",
    "A",
    "é",
    "'s",
    "1",
    ".",
    "漢",
    "\xa0",
]


def generate_fuzz_rows():
    rng = random.Random(1)
    texts = ("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(500))
    return [*make_edge_case_rows(), *enumerate(texts, 1000)]


@pytest.mark.parametrize(
    "name", [queries.SENTENCEPIECE_MODEL_FILE, "byte_bpe_50k.json", "word_bpe_49k.json"]
)
def test_segmented_token_counts_match_full_text_counts(spark, name):
    path = tokenizer_path(name)
    records = generate_fuzz_rows()
    texts = [text or "" for _, text in records]
    if name.endswith(".model"):
        encoded = SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    docs_df = make_corpus_df(spark, records).selectExpr("*", "'stale' AS n_tokens")
    counts_df = count_tokens(docs_df, path, segment_chars=3, batch_bytes=500)
    expected = [
        (doc_id, len(token_ids)) for (doc_id, _), token_ids in zip(records, encoded)
    ]
    assert_same_rows(counts_df.select("doc_id", "n_tokens"), expected)
    assert_extra_columns_unchanged(counts_df)


def test_batches_are_balanced_by_size_not_by_count():
    sizes = [100, 100, *[1] * 200, 50, 150]
    assert [sum(sizes[batch]) for batch in balanced_batches(sizes, 250)] == [
        200,
        200,
        200,
    ]
    assert balanced_batches([0, 0], 10) == [slice(0, 2)]
    assert balanced_batches([], 10) == []


@pytest.mark.usefixtures("large_table_plans")
def test_encode_and_decode_match_sentencepiece(spark, piece_file):
    model = SentencePieceProcessor(model_file=piece_file)
    records = generate_fuzz_rows()
    encoded_df = pieces.encode(
        make_corpus_df(spark, records), piece_file, block_bytes=8000
    )
    expected_ids = model.encode(
        [text or "" for _, text in records], add_bos=True, add_eos=True
    )
    expected = [
        (doc_id, token_ids, model.decode(token_ids))
        for (doc_id, _), token_ids in zip(records, expected_ids)
    ]
    assert_same_rows(pieces.decode(encoded_df, piece_file), expected)


def test_only_dictionaries_are_shuffled(spark, piece_file):
    encoded_df = pieces.encode(make_corpus_df(spark, [(1, None), (2, "")]), piece_file)
    assert (
        encoded_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 2
    )
    assert_same_rows(encoded_df, [(1, [1, 2]), (2, [1, 2])])


def test_null_or_empty_ids_decode_to_empty_string(spark, piece_file):
    encoded_df = make_corpus_df(spark, [(None,), ([],)], "ids array<int>")
    assert rows(pieces.decode(encoded_df, piece_file), "decoded") == [("",), ("",)]


def test_empty_table_returns_no_rows(spark, piece_file):
    assert rows(pieces.encode(make_corpus_df(spark, []), piece_file)) == []
    assert rows(count_tokens(make_corpus_df(spark, []), piece_file)) == []


def test_jobs_report_checksums_and_lengths(spark, sample_folder, piece_file):
    model = SentencePieceProcessor(model_file=piece_file)
    expected_round_trips, expected_lengths = [], []
    docs_df = queries.read_table(spark, sample_folder, "documents")
    for doc_id, text in rows(docs_df, "doc_id", "text"):
        token_ids = model.encode(text, add_bos=True, add_eos=True)
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            model.decode(token_ids).encode(),
        )
        expected_round_trips.append(
            (
                doc_id,
                len(token_ids),
                *(hashlib.sha256(data).hexdigest() for data in payloads),
            )
        )
        expected_lengths.append(
            (doc_id, len(text.encode()), len(token_ids) - 2, len(token_ids) - 2 > 4096)
        )
    assert_same_rows(
        queries.piece_round_trips(spark, sample_folder), expected_round_trips
    )
    assert_same_rows(queries.token_lengths(spark, sample_folder), expected_lengths)
