"""Turn raw documents into the token ids of a training mixture using the martwright.llm operators.

Each stage consumes the previous stage's full output. All but the last preserve the document schema.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from martwright.llm.columns import WORD_PATTERN, unique_column_name
from martwright.llm.execution import materialize_with_cleanup
from martwright.llm.mixing import mix_sources
from martwright.llm.near_duplicates import drop_near_duplicates
from martwright.llm.pieces import decode, encode
from martwright.llm.quality_rules import keep_good_documents
from martwright.llm.queries import SENTENCEPIECE_MODEL_FILE, read_table
from martwright.llm.repeated_spans import remove_repeated_spans
from martwright.llm.tokenizer_files import tokenizer_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule."""
    return keep_good_documents(docs)


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping one per cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans, update `n_chars` and drop documents that this leaves without words."""
    removed_col = unique_column_name(docs, "removed")
    is_modified = size(removed_col) > 0
    deduped = remove_repeated_spans(docs, removed_column=removed_col)
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn(
            "n_chars", when(is_modified, length("text")).otherwise(deduped["n_chars"])
        )
    return deduped.filter(~is_modified | col("text").rlike(WORD_PATTERN)).drop(
        removed_col
    )


def even_out_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sampled copy."""
    temp_cols = unique_column_name(docs, "epoch"), unique_column_name(docs, "position")
    return mix_sources(docs, output_columns=temp_cols).drop(*temp_cols)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning `doc_id`, `ids`, token count and decoded text."""
    model_file = tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    encoded = decode(encode(docs, model_file), model_file)
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


PIPELINE_STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", keep_one_of_each_class),
    ("repeated_spans", cut_repeated_passages),
    ("source_mixing", even_out_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
