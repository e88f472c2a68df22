"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import near_duplicates
from martwright.llm.minhash import LSHBanding, ngram_hashes
from martwright.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, rows


def make_corpus():
    rng = random.Random(4)

    def replace_random_words(words):
        indices = set(rng.sample(range(len(words)), rng.randint(0, 3)))
        return " ".join(
            f"x{rng.random()}" if i in indices else word for i, word in enumerate(words)
        )

    cluster_words = generate_text("crowd", 160).split()
    chain_words = generate_text("chain", 400).split()
    boundary_words = generate_text("edge", 54).split()
    texts = [
        *(replace_random_words(cluster_words) for _ in range(120)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)),
        # Sharing 40 of 50 n-grams is exactly at the Jaccard threshold; 39 is below it.
        *(
            " ".join(part)
            for part in (boundary_words, boundary_words[:44], boundary_words[11:])
        ),
        *("Two words", "two  WORDS", "two words more"),
        *(generate_text(n, 60) for n in range(50)),
    ]
    return [*make_edge_case_rows(), *enumerate(texts, 1000), (None, texts[0])]


def brute_force_near_duplicates(records):
    def extract_ngrams(text):
        words = (text or "").lower().encode().split()
        return {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        }

    ngram_sets = [extract_ngrams(text) for _, text in records]
    adjacency = np.array(
        [[5 * len(a & b) >= 4 * len(a | b) for b in ngram_sets] for a in ngram_sets]
    )
    reachability = adjacency
    for _ in range(10):
        reachability = reachability @ reachability
    ids = np.array([doc_id for doc_id, _ in records])
    return [
        (
            doc_id,
            min(set(ids[cluster_mask]) - {None}, default=None),
            int(links.sum()) - 1,
        )
        for doc_id, cluster_mask, links in zip(ids, reachability, adjacency)
    ]


@pytest.mark.usefixtures("large_table_plans")
def test_clusters_and_link_counts_match_brute_force_across_tiles(spark):
    clusters_df = cluster_near_duplicates(
        make_corpus_df(spark, make_corpus()), SimilaritySettings(tile_texts=16)
    )
    assert_same_rows(clusters_df, brute_force_near_duplicates(make_corpus()))


@pytest.mark.parametrize(
    "similarity", [SimilaritySettings(), SimilaritySettings(tile_texts=3)]
)
def test_deduplication_keeps_only_first_row_per_cluster(spark, similarity):
    docs = make_corpus_df(spark, make_corpus())
    deduped_df = drop_near_duplicates(docs, similarity)
    assert deduped_df.columns == docs.columns
    clusters = {
        (cluster_id, n_links == 0)
        for _, cluster_id, n_links in brute_force_near_duplicates(make_corpus())
    }
    assert_same_rows(
        deduped_df.drop("text"),
        [(cluster_id, *CONFLICTING_COLUMNS) for cluster_id, _ in clusters],
    )


def test_deduplicating_large_cluster_avoids_quadratic_shuffle(spark):
    records = [(n, f"{generate_text('crowd', 400)} x{n}") for n in range(1600)]
    original_verify = near_duplicates._verify
    shuffled_row_counts = []

    def count_and_verify(tile_pairs, similarity):
        shuffled_row_counts.append(tile_pairs.count())
        return original_verify(tile_pairs, similarity)

    with patch.object(near_duplicates, "_verify", count_and_verify):
        deduped_df = drop_near_duplicates(
            make_corpus_df(spark, records), SimilaritySettings(tile_texts=16)
        )
    assert rows(deduped_df, "doc_id") == [(0,)]
    # An all-pairs comparison of the 100 tiles would shuffle each text 100 times.
    assert sum(shuffled_row_counts) < 10 * len(records)


@pytest.mark.parametrize("recall", [0.5, 0.9, 0.999])
def test_lsh_banding_meets_target_recall_at_threshold(recall):
    banding = LSHBanding.for_recall(0.8, recall)
    assert (
        LSHBanding(banding.bands - 1, banding.rows).recall(0.8)
        < recall
        <= banding.recall(0.8)
    )
    full_texts = [generate_text(n, 54) for n in range(3000)]
    left, right = (
        banding.band_hashes(*ngram_hashes(pa.array(texts), 5))
        for texts in (full_texts, [" ".join(text.split()[:44]) for text in full_texts])
    )
    assert (left == right).any(axis=1).mean() == pytest.approx(
        banding.recall(0.8), abs=0.025
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(cluster_near_duplicates(make_corpus_df(spark, []))) == []
    assert rows(drop_near_duplicates(make_corpus_df(spark, []))) == []
