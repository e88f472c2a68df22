"""A recurrent language model that is trained on a full corpus and scores whole documents.

Documents are tokenized into ASCII-lowercased words followed by an end token. The network predicts
units: the end token, each frequent word, and suffix hash buckets for all other words. Within a
bucket, probabilities follow add-one smoothed training counts, with one pseudocount reserved for
unseen words. The word count table grows with the corpus, so it stays distributed.

Training uses iterative parameter mixing (McDonald et al., 2010). In each phase, tasks train network
replicas on different blocks and Spark averages their parameters. Every training token is read once.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    crc32,
    desc,
    length,
    lit,
    pmod,
    size,
    struct,
    substring,
    xxhash64,
)

from martwright.llm.arrays import group_sums, sizes_to_offsets
from martwright.llm.blocks import (
    EncodedTexts,
    encode_documents,
    iter_rows,
    unpack_numbers,
    unpack_strings,
)
from martwright.llm.columns import text_or_empty
from martwright.llm.execution import Batches, map_batches, materialize
from martwright.llm.gru import GRUNetwork
from martwright.llm.words import TokenizedTexts

SUFFIX_BYTES = 3
SUFFIX_BUCKETS = 256
MAX_VOCAB_WORD_BYTES = 64

_DICTIONARY_ENTRY_SCHEMA = pa.schema(
    {"block": pa.int64(), "slot": pa.int32(), "word": pa.binary(), "n": pa.int64()}
)
_PARAMETER_SCHEMA = pa.schema(
    {"parameter": pa.int32(), "value": pa.float32(), "tokens": pa.int64()}
)
_SCORES_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_tokens": pa.int64(),
        "n_known": pa.int64(),
        "unigram_score": pa.float64(),
        "score": pa.float64(),
    }
)


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. `window` is the truncated backpropagation length in tokens."""

    hidden: int = 16
    listed_words: int = 4096
    classes: int = 48
    window: int = 16
    rate: float = 0.04
    phases: int = 3
    block_bytes: int = 16 << 20


@dataclass(frozen=True)
class UnitVocabulary:
    """A token-to-unit mapping. `mass` holds each unit's total add-one smoothed token count."""

    listed: dict[bytes, int]
    by_ending: list[int]
    end: int
    mass: np.ndarray

    def of(self, word: bytes) -> int:
        """Return the unit ID of `word`, falling back to that of its suffix bucket."""
        if word in self.listed:
            return self.listed[word]
        return self.by_ending[zlib.crc32(word[-SUFFIX_BYTES:]) % SUFFIX_BUCKETS]


@dataclass(frozen=True)
class Predictor:
    """The fixed-size part of the model, which is serialized to every task."""

    network: GRUNetwork
    units: UnitVocabulary
    documents: int
    tokens: int
    distinct_tokens: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the `count` of every `word` in its training corpus."""

    predictor: Predictor
    word_counts: DataFrame
    training_blocks: DataFrame

    def score(self, docs_df: DataFrame, block_bytes: int = 16 << 20) -> DataFrame:
        """Return one row per document with the log10 probability of its full text.

        `score` comes from the model, with the hidden state carried across the whole document.
        `unigram_score` uses add-one smoothed word counts. `n_known` is how many of the `n_tokens`
        occur in the training corpus. Null or empty text is scored as a single end token. Rows with
        null or duplicate IDs are scored separately, other columns are ignored, and empty input
        returns no rows.
        """
        return self._score_blocks(_encode_blocks(docs_df, block_bytes))

    def score_training_documents(self) -> DataFrame:
        """Like `score` for the training documents, reusing their encoded blocks."""
        return self._score_blocks(self.training_blocks)

    def _score_blocks(self, blocks_df: DataFrame) -> DataFrame:
        known_words_df = _get_dictionary_entries(blocks_df).join(
            self.word_counts, "word"
        )
        # Collect one list per block, bounded by the size of the block's dictionary.
        slot_counts = collect_list(struct("slot", "count"))
        counts_df = known_words_df.groupBy("block").agg(slot_counts.alias("known"))
        joined_df = blocks_df.join(counts_df.hint("merge"), "block", "left").select(
            *blocks_df.columns,
            col("known.slot").alias("slots"),
            col("known.count").alias("counts"),
        )
        return map_batches(
            joined_df, partial(_score_partition, self.predictor), _SCORES_SCHEMA
        )


def train_language_model(
    docs_df: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> LanguageModel:
    """Train on the full text of every row, including duplicates. Null text is treated as empty.

    Empty input produces a model with a uniform distribution over units.
    """
    blocks_df = _encode_blocks(docs_df, settings.block_bytes)
    counts_df = materialize(
        _get_dictionary_entries(blocks_df)
        .groupBy("word")
        .agg(F.sum("n").alias("count"))
    )
    num_docs = blocks_df.agg(F.sum(size("lengths"))).first()[0] or 0
    predictor = _init_predictor(counts_df, num_docs, settings)

    for phase in range(settings.phases):
        phase_df = blocks_df.filter(
            pmod(xxhash64("block"), lit(settings.phases)) == phase
        )
        params_df = map_batches(
            phase_df, partial(_train_partition, predictor, settings), _PARAMETER_SCHEMA
        )
        mean = F.sum(col("value").cast("double") * col("tokens")) / F.sum("tokens")
        averaged = (
            params_df.groupBy("parameter")
            .agg(mean.cast("float").alias("value"))
            .toArrow()
        )
        if averaged.num_rows:
            parameters = averaged.sort_by("parameter")["value"].to_numpy()
            network = replace(predictor.network, parameters=parameters)
            predictor = replace(predictor, network=network)
    return LanguageModel(predictor, counts_df, blocks_df)


def _init_predictor(
    counts_df: DataFrame, num_docs: int, settings: TrainingSettings
) -> Predictor:
    suffix_bucket = (
        crc32(substring("word", -SUFFIX_BYTES, SUFFIX_BYTES)) % SUFFIX_BUCKETS
    )
    words_df = counts_df.withColumn("ending", suffix_bucket)
    bucket_stats = words_df.groupBy("ending").agg(F.sum("count"), count("*")).collect()
    eligible_df = words_df.filter(length("word") <= MAX_VOCAB_WORD_BYTES)
    vocab = (
        eligible_df.orderBy(desc("count"), "word")
        .limit(settings.listed_words)
        .collect()
    )

    mass = np.array(
        [1] * SUFFIX_BUCKETS + [num_docs + 1] + [row["count"] + 1 for row in vocab]
    )
    for bucket, num_tokens, num_distinct in bucket_stats:
        mass[bucket] += num_tokens + num_distinct
    for row in vocab:
        mass[row.ending] -= row["count"] + 1
    by_frequency = np.argsort(-mass, kind="stable")
    unit_ids = np.argsort(by_frequency).tolist()
    end_unit, *word_units = unit_ids[SUFFIX_BUCKETS:]
    units = UnitVocabulary(
        listed={bytes(row.word): unit for row, unit in zip(vocab, word_units)},
        by_ending=unit_ids[:SUFFIX_BUCKETS],
        end=end_unit,
        mass=mass[by_frequency],
    )
    return Predictor(
        network=GRUNetwork.untrained(
            units.mass, units.end, settings.hidden, settings.classes
        ),
        units=units,
        documents=num_docs,
        tokens=sum(num_tokens for _, num_tokens, _ in bucket_stats) + num_docs,
        distinct_tokens=sum(num_distinct for _, _, num_distinct in bucket_stats)
        + (num_docs > 0),
    )


def _encode_blocks(docs_df: DataFrame, block_bytes: int) -> DataFrame:
    def tokenize(texts: pa.Array) -> EncodedTexts:
        tokenized = TokenizedTexts.of(texts, lower_ascii=True)
        return EncodedTexts(
            np.diff(tokenized.text_words), tokenized.codes, tokenized.vocabulary
        )

    return encode_documents(docs_df, text_or_empty(), tokenize, block_bytes)


def _get_dictionary_entries(blocks_df: DataFrame) -> DataFrame:
    """Return one row per block and distinct word, with its dictionary slot and in-block count."""

    def unpack(batches: Batches) -> Iterator[list]:
        for row in iter_rows(batches):
            words = unpack_strings(row["dictionary"])
            counts = np.bincount(unpack_numbers(row["codes"]))
            yield [
                np.full(len(words), row["block"]),
                np.arange(len(words)),
                words,
                counts,
            ]

    return map_batches(
        blocks_df.select("block", "codes", "dictionary"),
        unpack,
        _DICTIONARY_ENTRY_SCHEMA,
    )


def _unpack_block_tokens(
    row: dict, units: UnitVocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's slot and each slot's unit ID. The end token gets an extra final slot."""
    words = unpack_strings(row["dictionary"])
    slots = np.insert(
        unpack_numbers(row["codes"]), np.cumsum(row["lengths"]), len(words)
    )
    return slots, np.array([*map(units.of, words), units.end], np.int32)


def _train_partition(
    predictor: Predictor, settings: TrainingSettings, batches: Batches
) -> Iterator[list]:
    network, num_tokens = predictor.network, 0
    for row in iter_rows(batches):
        slots, unit_ids = _unpack_block_tokens(row, predictor.units)
        network = network.trained_on(unit_ids[slots], settings.window, settings.rate)
        num_tokens += len(slots)
    if num_tokens:
        num_params = len(network.parameters)
        yield [
            np.arange(num_params),
            network.parameters,
            np.full(num_params, num_tokens),
        ]


def _score_partition(predictor: Predictor, batches: Batches) -> Iterator[list]:
    for row in iter_rows(batches):
        slots, unit_ids = _unpack_block_tokens(row, predictor.units)
        counts = np.zeros(len(unit_ids))
        counts[row["slots"] or []] = row["counts"] or []
        counts[-1] = predictor.documents
        unigram_log_p = np.log10(
            (counts + 1) / (predictor.tokens + predictor.distinct_tokens + 1)
        )
        within_unit_log_p = np.log10((counts + 1) / predictor.units.mass[unit_ids])

        lengths = np.array(row["lengths"]) + 1
        sum_by_document = partial(
            group_sums, offsets=sizes_to_offsets(lengths), dtype=np.float64
        )
        unit_log_p = sum_by_document(
            predictor.network.log_probabilities(unit_ids[slots], lengths)
        )
        yield [
            row["doc_ids"],
            lengths,
            sum_by_document((counts > 0)[slots], dtype=np.int64),
            sum_by_document(unigram_log_p[slots]),
            unit_log_p / math.log(10) + sum_by_document(within_unit_log_p[slots]),
        ]
