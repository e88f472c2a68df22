"""Toxicity scoring with multiple-instance learning: train on document labels, score sentences.

A sentence is toxic with probability sigmoid(bias + the weights of its words and word stems). A
document is toxic if any sentence is: 1 - product(1 - p), the noisy-or (Viola et al., 2005).
Fitting this to document labels attributes toxicity to sentences that occur in toxic documents but
not in clean ones. Weights are non-negative, so benign words cannot offset toxic ones.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, xxhash64

from martwright.llm.arrays import (
    balanced_batches,
    offsets_to_group_ids,
    group_sums,
    to_lists,
)
from martwright.llm.columns import text_or_empty
from martwright.llm.execution import materialize, with_computed_columns
from martwright.llm.words import TokenizedTexts

STEM_CHARS = (4, 5, 6)
# Feature selection: minimum toxic document frequency, and minimum lift over the clean rate.
MIN_TOXIC_DOCUMENTS = 2
MIN_LIFT = 4

_UNTRAINED_BIAS = -8.0
_FIT_BATCH_BYTES = 1 << 20
_NON_ALPHANUMERIC_PATTERN = re.compile(r"[\W_]+")

_SENTENCE_TYPE = pa.struct(
    {"number": pa.int32(), "text": pa.string(), "score": pa.float64()}
)
_SCORES_SCHEMA = pa.schema(
    {"toxicity": pa.float64(), "offending": pa.list_(_SENTENCE_TYPE)}
)


@dataclass(frozen=True)
class ToxicityModel:
    """Noisy-or model with hashed `features` in ascending order and their matching `weights`."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, sentence_threshold: float = 0.5) -> DataFrame:
        """Add each document's `toxicity` score from 0 to 1 and its `offending` sentences.

        `offending` lists the sentences at or above the threshold, with their zero-based `number`,
        `text` and `score`. A null or empty text has no sentences and scores 0. Duplicate rows are
        kept. The two output columns are replaced if present; others pass through, nulls included.
        """

        def score_batch(texts: pa.Array) -> list:
            sentences = _SentenceFeatures.of(texts)
            feature_weights = np.append(self.weights, 0)[
                _places(self.features, sentences.features)
            ]
            word_weights = feature_weights.sum(axis=1)[sentences.words.codes]
            logits = self.bias + group_sums(word_weights, sentences.offsets, np.float64)
            softplus = np.logaddexp(0, logits)
            toxicity = -np.expm1(
                -group_sums(softplus, sentences.text_offsets, np.float64)
            )
            return [
                toxicity,
                sentences.listed(-np.expm1(-softplus), sentence_threshold),
            ]

        return with_computed_columns(
            docs, text_or_empty().cast("binary"), lambda: score_batch, _SCORES_SCHEMA
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_bytes: int = 32 << 20,
    penalty: float = 0.1,
    steps: int = 300,
) -> ToxicityModel:
    """Fit to `labels` (doc_id, toxic as 0 or 1) on a bounded, deterministic sample of full texts.

    The sample is capped at `max_documents` and `max_bytes` to bound driver memory. `penalty` is the
    L1 regularisation strength. Labels with a null id or value, or with no matching document, are
    ignored. Ids are deduplicated, taking the maximum text and counting as toxic if any label is.
    Without toxic examples, every text scores near 0.
    """
    sample = _sample_labelled_documents(docs, labels, max_documents, max_bytes)
    is_toxic = sample["toxic"].to_numpy()
    features = _select_features_by_lift(sample["text"], is_toxic)

    # The feature and sentence index of each occurrence, and the document index of each sentence.
    feature_idx, sentence_idx, doc_idx = ([np.zeros(0, np.intp)] for _ in range(3))
    for batch_start, sentences in _iter_sentence_batches(sample["text"]):
        positions = _places(features, sentences.features)[sentences.words.codes]
        word_idx, feature_type = np.nonzero(positions < len(features))
        feature_idx.append(positions[word_idx, feature_type])
        sentence_idx.append(
            offsets_to_group_ids(sentences.offsets)[word_idx] + sum(map(len, doc_idx))
        )
        doc_idx.append(offsets_to_group_ids(sentences.text_offsets) + batch_start)
    instances = map(np.concatenate, (feature_idx, sentence_idx, doc_idx))
    weights, bias = _fit_noisy_or(*instances, is_toxic, len(features), penalty, steps)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


@dataclass(frozen=True)
class _SentenceFeatures:
    """Sentence offsets and hashed word and stem features for a batch of texts.

    `features` has one row per distinct word, with 0 where the word is shorter than the stem length.
    """

    words: TokenizedTexts
    features: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _SentenceFeatures:
        words = TokenizedTexts.of(texts)
        offsets = words.sentence_words()
        vocabulary = (
            word.decode(errors="replace") for word in words.vocabulary.to_pylist()
        )
        normalized = [
            _NON_ALPHANUMERIC_PATTERN.sub("", word.lower()) for word in vocabulary
        ]
        word_hashes = [zlib.crc32(word.encode()) for word in normalized]
        stem_hashes = [
            [
                zlib.crc32(word[:size].encode(), size) if len(word) >= size else 0
                for word in normalized
            ]
            for size in STEM_CHARS
        ]
        features = np.array([word_hashes, *stem_hashes], np.uint32).T
        return cls(words, features, offsets, np.searchsorted(offsets, words.text_words))

    def listed(self, scores: np.ndarray, threshold: float) -> pa.Array:
        flagged = np.flatnonzero(scores >= threshold)
        numbers = (
            flagged
            - self.text_offsets[offsets_to_group_ids(self.text_offsets)[flagged]]
        )
        starts = self.words.starts[self.offsets[flagged]]
        ends = self.words.ends[self.offsets[flagged + 1] - 1]
        texts = [
            self.words.data[start:end].decode(errors="replace")
            for start, end in zip(starts, ends)
        ]
        sentences = pa.array(list(zip(numbers, texts, scores[flagged])), _SENTENCE_TYPE)
        return to_lists(sentences, np.searchsorted(flagged, self.text_offsets))


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_bytes: int
) -> pa.Table:
    sampled_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .withColumn("draw", xxhash64("doc_id"))
        .orderBy("draw")
        .limit(max_documents)
    )
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    labelled = materialize(
        texts.filter(length("text") <= max_bytes)
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "toxic")
        .agg(F.max("text").alias("text"))
    )
    sizes = sorted(labelled.select("draw", length("text")).collect())
    cumulative_bytes = accumulate(size for _, size in sizes)
    n_within_limit = len(
        list(takewhile(lambda total: total <= max_bytes, cumulative_bytes))
    )
    if n_within_limit < len(sizes):
        labelled = labelled.filter(col("draw") < sizes[n_within_limit].draw)
    return labelled.toArrow().sort_by("draw")


def _iter_sentence_batches(
    texts: pa.ChunkedArray,
) -> Iterator[tuple[int, _SentenceFeatures]]:
    sizes = [text.as_buffer().size for text in texts]
    for batch in balanced_batches(sizes, _FIT_BATCH_BYTES):
        yield batch.start, _SentenceFeatures.of(texts[batch].combine_chunks())


def _select_features_by_lift(
    texts: pa.ChunkedArray, is_toxic: np.ndarray
) -> np.ndarray:
    def iter_doc_features(mask: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of the selected documents' features, deduplicated per document."""
        for _, sentences in _iter_sentence_batches(texts.filter(mask)):
            doc_idx = offsets_to_group_ids(sentences.words.text_words).astype(
                np.uint64
            )[:, None]
            pairs = np.sort(
                doc_idx << np.uint64(32) | sentences.features[sentences.words.codes],
                None,
            )
            yield pairs[np.diff(pairs, prepend=np.uint64(0)) > 0].astype(np.uint32)

    hashes = np.concatenate([np.zeros(0, np.uint32), *iter_doc_features(is_toxic)])
    features, toxic_counts = np.unique(hashes[hashes > 0], return_counts=True)
    features, toxic_counts = (
        array[toxic_counts >= MIN_TOXIC_DOCUMENTS] for array in (features, toxic_counts)
    )
    clean_counts = np.zeros(len(features))
    for hashes in iter_doc_features(~is_toxic):
        clean_counts += np.bincount(
            _places(features, hashes), minlength=len(features) + 1
        )[:-1]
    return features[
        toxic_counts * np.sum(~is_toxic) >= MIN_LIFT * clean_counts * np.sum(is_toxic)
    ]


def _places(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each target's index in `sorted_values`, or `len(sorted_values)` if it is absent."""
    indices = np.searchsorted(sorted_values, targets)
    return np.where(
        np.append(sorted_values, 0)[indices] == targets, indices, len(sorted_values)
    )


def _fit_noisy_or(
    feature_idx: np.ndarray,
    sentence_idx: np.ndarray,
    doc_idx: np.ndarray,
    is_toxic: np.ndarray,
    n_features: int,
    penalty: float,
    steps: int,
) -> tuple[np.ndarray, float]:
    """Minimise L1-regularised log loss with projected Adam, keeping weights non-negative."""
    parameters = np.append(np.zeros(n_features), _UNTRAINED_BIAS)
    weights = parameters[:-1]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for _ in range(steps):
        logits = parameters[-1] + np.bincount(
            sentence_idx, weights[feature_idx], len(doc_idx)
        )
        softplus = np.logaddexp(0, logits)
        # A document is clean with probability exp(-total).
        total = np.bincount(doc_idx, softplus, len(is_toxic)) + 1e-12
        d_total = np.where(is_toxic, np.exp(-total) / np.expm1(-total), 1.0)
        d_logits = d_total[doc_idx] * -np.expm1(-softplus)
        d_weights = (
            np.bincount(feature_idx, d_logits[sentence_idx], n_features) + penalty
        )
        gradient = np.append(d_weights, d_logits.sum())
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters -= 0.5 * first_moment / (np.sqrt(second_moment) + 2)
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])
