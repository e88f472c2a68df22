"""Test vector search against a brute-force baseline."""

import math

import numpy as np
import pytest

from martwright.llm import queries
from martwright.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from martwright.llm.neighbours import (
    IndexSettings,
    build_index,
    draw,
    filter_valid_vectors,
)
from tests.llm.corpora import make_corpus_df
from tests.support import rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbours(vectors, k, every):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()))
    for query_id in ids[ids % every == 0].tolist():
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1]
        top_k = [idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id][:k]
        yield from (
            (query_id, rank, ids[idx], scores[idx]) for rank, idx in enumerate(top_k, 1)
        )


def recall(actual, expected):
    pairs = [
        {(query_id, neighbour_id) for query_id, _, neighbour_id, *_ in result}
        for result in (actual, expected)
    ]
    return len(pairs[0] & pairs[1]) / len(pairs[1])


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, 12))[np.arange(count) % 40] + rng.normal(
        0, 0.4, (count, 12)
    )


def run_vector_search(spark, folder, records):
    make_corpus_df(spark, records, VECTOR_SCHEMA).write.parquet(
        f"{folder}/embeddings.parquet"
    )
    return sorted(
        rows(queries.nearest_vectors(spark, str(folder)).drop("measured_recall"))
    )


def test_nearest_vectors_meets_recall_target_with_exact_scores(spark, full_folder):
    embeddings_df = queries.read_table(spark, full_folder, "embeddings")
    expected = list(
        brute_force_neighbours(
            dict(rows(embeddings_df, "vec_id", "embedding")), 20, every=20
        )
    )
    actual = rows(queries.nearest_vectors(spark, full_folder))
    assert len(actual) == len(expected)
    assert (
        actual[0][4] == pytest.approx(recall(actual, expected)) and actual[0][4] >= 0.9
    )
    exact_scores = {
        (query_id, neighbour_id): score for query_id, _, neighbour_id, score in expected
    }
    assert all(
        exact_scores.get((query_id, neighbour_id), score) == score
        for query_id, _, neighbour_id, score, _ in actual
    )


@pytest.mark.usefixtures("large_table_plans")
def test_search_handles_varied_norms_and_many_duplicates_with_small_tiles(spark):
    matrix = generate_clustered_vectors(3000) * np.random.default_rng(1).uniform(
        0.5, 2, (3000, 1)
    )
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    valid_df = filter_valid_vectors(
        make_corpus_df(spark, list(vectors.items()), VECTOR_SCHEMA),
        "vec_id",
        "embedding",
    )
    index = build_index(
        valid_df, IndexSettings(list_rows=40, sample_rows=1500, tile_rows=50)
    )
    query_df = valid_df.filter("id % 10 = 0")
    assert index.home_sizes.sum() == 3000 < index.sizes.sum()

    expected = list(brute_force_neighbours(vectors, 10, every=10))
    ratio = index.ratio_for_recall(draw(query_df, 100), 10, 0.97)
    assert recall(rows(index.search(query_df, 10, ratio)), expected) >= 0.9
    assert sorted(rows(index.search(query_df, 10, 1e6))) == expected


def test_clusters_are_balanced_and_graph_finds_nearest_and_prunes_probes():
    points = generate_clustered_vectors(4000).astype(np.float32)
    graph = CentroidGraph.over(fit_balanced_centroids(points, 200), points)
    nearest = squared_distances(points, graph.centres).argmin(axis=1)
    assert np.bincount(nearest).max() <= 4 * 20
    assert (graph.nearest(points)[0][:, 0] == nearest).mean() > 0.97
    probes, _ = graph.within(points, 1.5, np.bincount(nearest, minlength=200), 1)
    assert len(set(probes)) == 4000 and len(probes) < 0.05 * 200 * 4000


def test_dense_region_does_not_require_larger_probe_ratio():
    points = generate_clustered_vectors(4000).astype(np.float32)
    points[:400] = points[0] + 0.01 * points[400:800]
    graph = CentroidGraph.over(fit_balanced_centroids(points, 200), points)
    distances = squared_distances(points[:400], graph.centres)
    assert graph.ratios(distances)[:, distances.argmin(axis=1)].max() <= 1


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    valid_vectors = {
        0: [1.0, 0.0],
        1: [2.0, 1.0],
        2: [2.0, 1.0],
        3: [-1.0, 5.0],
        -20: [0.0, 1e-3],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0],
    ]
    edge_cases = [
        *zip(range(20, 200, 20), invalid_vectors),
        (None, [9.0, 9.0]),
        (1, [2.0, 1.0]),
        (1, [3.0, 0.0]),
    ]
    actual = run_vector_search(spark, tmp_path, [*valid_vectors.items(), *edge_cases])
    assert actual == sorted(brute_force_neighbours(valid_vectors, 20, every=20))


@pytest.mark.parametrize("records", [[], [(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, tmp_path, records):
    assert run_vector_search(spark, tmp_path, records) == []
