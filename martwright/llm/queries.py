"""Ready-to-run jobs that apply each corpus operator to a folder of Parquet tables.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, toxic) and
`embeddings` (vec_id, embedding). Jobs report metrics; the operators also return texts and spans.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    crc32,
    isnull,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from martwright.llm import text_measures as measure
from martwright.llm.arrays import from_lists
from martwright.llm.columns import text_or_empty, split_words
from martwright.llm.execution import materialize, with_computed_columns
from martwright.llm.language_model import train_language_model
from martwright.llm.licenses import BASE_PHRASES, scan_licenses
from martwright.llm.mixing import mix_sources
from martwright.llm.near_duplicates import cluster_near_duplicates
from martwright.llm.neighbours import build_index, draw, filter_valid_vectors
from martwright.llm.pieces import decoder, encode
from martwright.llm.quality_rules import STYLE_RULES, exceeds_percent, judge_documents
from martwright.llm.repeated_spans import remove_repeated_spans
from martwright.llm.token_counts import count_tokens
from martwright.llm.tokenizer_files import tokenizer_path
from martwright.llm.toxicity import train_toxicity_model

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the documents."""
    docs = _read_texts(spark, folder)
    held_out = _in_fold(2, of=7)
    model = train_language_model(docs.filter(~held_out))
    scores = model.score_training_documents().union(model.score(docs.filter(held_out)))
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.predictor.tokens).cast("long").alias("train_tokens"),
        col("unigram_score").alias("base_score"),
        "score",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity and offending sentences, training on 4/5 of the labels."""
    docs = _read_texts(spark, folder)
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        col("offending.text").alias("offending_sentences"),
    )


def piece_round_trips(
    spark: SparkSession, folder: str, model_file: str | None = None
) -> DataFrame:
    """Return checksums of each document's SentencePiece token ids and decoded text."""
    model_file = model_file or tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    encoded = encode(_read_texts(spark, folder), model_file)
    decoder_factory = partial(_make_digest_decoder, Path(model_file).read_bytes())
    result_schema = pa.schema({"decoded": pa.string(), "ids_sha256": pa.string()})
    return with_computed_columns(
        encoded, col("ids"), decoder_factory, result_schema
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of similar documents."""
    return cluster_near_duplicates(_read_texts(spark, folder))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's deduplicated text and the number of passages and bytes removed."""
    removed_bytes = aggregate(
        "removed", lit(0), lambda acc, span: acc + span.end - span.start
    )
    return remove_repeated_spans(_read_texts(spark, folder)).select(
        "doc_id",
        "text",
        size("removed").cast("long").alias("removed_passages"),
        removed_bytes.cast("long").alias("removed_bytes"),
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Return a source-balanced sampling schedule, with one row each time a document is sampled."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "source", "epoch", "position")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's common-license positions, detected licenses and restriction score."""
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES)
    )
    return scan_licenses(_read_texts(spark, folder)).select(
        "doc_id",
        "n_words",
        size(base_notices).cast("long").alias("n_base"),
        array_min(base_notices["word"]).alias("first_word"),
        array_max(base_notices["word"]).alias("last_word"),
        array_join(sort_array(array_distinct(base_notices["label"])), ",").alias(
            "base_labels"
        ),
        array_join("labels", ",").alias("labels"),
        col("restriction").alias("score"),
    )


def token_lengths(
    spark: SparkSession,
    folder: str,
    tokenizer_file: str | None = None,
    limit: int = 4096,
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    token_counts = count_tokens(
        _read_texts(spark, folder),
        tokenizer_file or tokenizer_path(SENTENCEPIECE_MODEL_FILE),
    )
    return token_counts.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic quality metrics and whether it passes the quality rules.

    The length and repetition checks reuse these metrics, so the cascade runs only the other rules.
    """
    evaluated_docs = judge_documents(_read_texts(spark, folder), STYLE_RULES)
    words = col("words")
    metrics: dict[str, Column] = {
        "n_words": size(words),
        "word_chars": measure.word_chars(words),
        "n_symbols": measure.symbols(text_or_empty()),
        "n_dup_lines": measure.count_duplicates(
            measure.non_blank_lines(text_or_empty())
        ),
        "n_repeat_words": measure.repeated_window_words(words),
    }
    n_words = col("n_words")
    base_failed = (n_words < 10) | exceeds_percent(col("n_repeat_words"), 20, n_words)
    return (
        evaluated_docs.withColumn("words", split_words(text_or_empty()))
        .withColumns({name: value.cast("long") for name, value in metrics.items()})
        .select(
            "doc_id",
            *metrics,
            base_failed.alias("base_failed"),
            (~base_failed & isnull("rejected_by")).alias("kept"),
        )
    )


QUALITY_VERDICTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, word = lag(word) OVER reading AS stutter,
           list(word) OVER (reading ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS run
    FROM placed WINDOW reading AS (PARTITION BY row_no ORDER BY place)
), repeats AS (
    SELECT *, len(run) = 5 AND count(*) OVER (PARTITION BY row_no, run) > 1 AS repeated FROM windows
), coverage AS (
    SELECT *,
           bool_or(repeated) OVER (PARTITION BY row_no ORDER BY place ROWS 4 PRECEDING) AS covered
    FROM repeats
), sums AS (
    SELECT row_no, sum(length(word)) AS chars, count_if(covered) AS covered,
           count(*) FILTER (stutter) AS stutters
    FROM coverage GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(chars, 0)::BIGINT AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0)::BIGINT AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
       NOT (base_failed OR 2 * stutters > n_words OR word_chars > 15 * n_words
            OR 2 * n_dup_lines > len(lines) OR 50 * n_symbols > length(body)
            OR 5 * len(regexp_extract_all(body, '\p{Lu}')) > 2 * length(body)
            OR 2 * len(regexp_extract_all(body, '[0-9]')) > length(body)) AS kept
FROM texts LEFT JOIN sums USING (row_no)
"""


def nearest_vectors(
    spark: SparkSession,
    folder: str,
    k: int = 20,
    recall: float = 0.97,
    sample_queries: int = 256,
) -> DataFrame:
    """Find the top `k` neighbours by inner product for every twentieth vector.

    One query sample tunes how many lists are probed to reach `recall`. A second sample is compared
    with brute-force search to compute `measured_recall`.
    """
    vectors = filter_valid_vectors(
        read_table(spark, folder, "embeddings"), "vec_id", "embedding"
    )
    queries = vectors.filter(col("id") % 20 == 0)
    index = build_index(vectors)
    probe_ratio = index.ratio_for_recall(
        draw(queries, sample_queries, seed=1), k, recall
    )
    neighbours = materialize(index.search(queries, k, probe_ratio))
    measured_recall = index.recall(neighbours, draw(queries, sample_queries, seed=2), k)
    return neighbours.withColumnRenamed("id", "vec_id").withColumn(
        "measured_recall", lit(measured_recall)
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    """Check fold membership by CRC32 of the id, reproducible in any tool. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _make_digest_decoder(content: bytes) -> Callable[[pa.Array], list[list[str]]]:
    """Combine decoding and hashing, since each Python step needs its own process per task."""
    decode = decoder(content)

    def decode_and_hash(encoded: pa.Array) -> list[list[str]]:
        ids, offsets = from_lists(encoded)
        ids = ids.astype("<u4")
        digests = [
            hashlib.sha256(ids[start:end]).hexdigest()
            for start, end in pairwise(offsets)
        ]
        return [*decode(encoded), digests]

    return decode_and_hash
