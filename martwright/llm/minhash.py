"""Word n-gram hashing, MinHash LSH banding and exact Jaccard similarity."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from martwright.llm.arrays import offsets_to_group_ids, sizes_to_offsets, run_offsets
from martwright.llm.words import TokenizedTexts

# The multipliers of the SplitMix64 generator.
_HASH_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class LSHBanding:
    """LSH parameters: texts are candidates if all `rows` MinHashes match in any of the `bands`."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 256
    ) -> LSHBanding:
        """Return the most selective banding that achieves `recall` for pairs at `threshold`."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        feasible = []
        for rows in range(1, max_hashes + 1):
            options = (cls(bands, rows) for bands in range(1, max_hashes // rows + 1))
            feasible += [
                option for option in options if option.recall(threshold) >= recall
            ][:1]
        if not feasible:
            raise ValueError(
                f"{max_hashes} hashes cannot reach recall {recall} at {threshold}"
            )
        below_threshold = np.linspace(0, threshold, 100, endpoint=False)
        return min(feasible, key=lambda banding: banding.recall(below_threshold).sum())

    def recall(self, similarity: float | np.ndarray) -> float | np.ndarray:
        """Return the probability that a pair with this similarity becomes a candidate."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def band_hashes(self, ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of band hashes per text. Hashes from different bands do not collide."""
        rng = np.random.default_rng(0)
        multipliers = rng.integers(0, 1 << 32, (self.bands, self.rows), np.uint32) | 1
        ngrams32 = ngrams.astype(np.uint32) | 1
        hashes = np.empty((self.bands, len(offsets) - 1), np.uint64)
        for band, band_multipliers in enumerate(multipliers):
            hashes[band] = band << 32
            for multiplier in band_multipliers:
                min_hashes = np.minimum.reduceat(ngrams32 * multiplier, offsets[:-1])
                hashes[band] = _mix_hash(hashes[band] + min_hashes)
        return hashes.view(np.int64).T


def ngram_hashes(texts: pa.Array, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each lowercased word n-gram, along with per-text offsets.

    A text with fewer than `ngram_size` words, including an empty one, yields a single n-gram.
    """
    words = TokenizedTexts.of(texts)
    word_counts = np.diff(words.text_words)
    padded = np.insert(
        words.hashes(ignore_case=True), np.repeat(words.text_words[1:], ngram_size), 0
    )
    window_hashes = np.zeros(len(padded) - ngram_size + 1, np.uint64)
    for shift in range(ngram_size):
        window_hashes = (
            window_hashes * _HASH_MULTIPLIERS[0]
            + padded[shift : shift + len(window_hashes)]
        )

    offsets = sizes_to_offsets(np.maximum(word_counts - ngram_size + 1, 1))
    skipped = sizes_to_offsets(word_counts + ngram_size) - offsets
    return (
        _mix_hash(
            window_hashes[
                np.arange(offsets[-1]) + skipped[offsets_to_group_ids(offsets)]
            ]
        ),
        offsets,
    )


def jaccard_matrix(ngrams: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity of the texts' n-gram sets."""
    n_texts = len(offsets) - 1
    order = np.argsort(ngrams, kind="stable")
    ngram_ids = offsets_to_group_ids(run_offsets(ngrams[order]))
    text_ids = offsets_to_group_ids(offsets)[order]
    distinct_indices = run_offsets(ngram_ids.astype(np.int64) * n_texts + text_ids)[:-1]
    ngram_ids = ngram_ids[distinct_indices]
    text_ids = text_ids[distinct_indices]
    set_sizes = np.bincount(text_ids, minlength=n_texts)

    is_shared = np.bincount(ngram_ids)[ngram_ids] > 1
    text_ids = text_ids[is_shared]
    ngram_offsets = run_offsets(ngram_ids[is_shared])
    intersections = np.zeros((n_texts, n_texts))
    chunk_size = math.ceil(_MATRIX_CELLS / n_texts)
    for start in range(0, len(ngram_offsets) - 1, chunk_size):
        chunk_offsets = ngram_offsets[start : start + chunk_size + 1]
        incidence = np.zeros((n_texts, len(chunk_offsets) - 1), np.float32)
        incidence[
            text_ids[chunk_offsets[0] : chunk_offsets[-1]],
            offsets_to_group_ids(chunk_offsets),
        ] = 1
        intersections += incidence @ incidence.T
    np.fill_diagonal(intersections, set_sizes)
    return intersections / (set_sizes[:, None] + set_sizes - intersections)


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for multiplier in _HASH_MULTIPLIERS:
        values = (values ^ values >> np.uint64(31)) * multiplier
    return values ^ values >> np.uint64(31)
