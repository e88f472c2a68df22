"""Approximate maximum inner product search over balanced posting lists (Chen et al., 2021).

Centroids are fitted on a bounded sample. Each vector is assigned to its nearest centroid's list,
and boundary vectors are replicated to several lists. A query traverses the centroid graph and
probes the lists within a ratio of the nearest centroid's distance. Lists and queries are grouped
into tiles of bounded size, so neither a large list nor a frequently probed one causes task skew.

An extra dimension gives all vectors the same norm, which reduces maximum inner product search to
nearest neighbour search (Bachrach et al., 2014). Scores always come from the original vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    forall,
    get,
    hypot,
    isnotnull,
    lit,
    mode,
    pmod,
    sequence,
    size,
    split,
    xxhash64,
)

from martwright.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    squared_distances,
)
from martwright.llm.execution import Batches, map_batches, map_groups, materialize
from martwright.llm.top_scores import (
    TOP_K_SCHEMA,
    as_matrix,
    compute_tile_top_k,
    merge_top_k,
)

_ROWS_PER_BATCH = 512
_ROUNDING_TOLERANCE = 1.00001

_LIST_ASSIGNMENT_SCHEMA = pa.schema(
    {"list": pa.int32(), "id": pa.int64(), "vector": pa.list_(pa.float64())}
)
_POSTING_SCHEMA = _LIST_ASSIGNMENT_SCHEMA.append(pa.field("is_home", pa.bool_()))


@dataclass(frozen=True)
class IndexSettings:
    """Index settings. `sample_rows` and `max_lists` limit in-memory fitting, not the rows indexed."""

    list_rows: int = 128
    max_lists: int = 8192
    sample_rows: int = 65_536
    replicas: int = 4
    border_ratio: float = 1.1
    tile_rows: int = 1024


def filter_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return `id` and `vector` for the rows that are valid for search.

    Drops null ids and vectors that are null, are all zeros, contain a null or non-finite value, or
    do not have the most common dimension. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. Other columns are ignored.
    """
    vectors = df.select(
        col(id_column).cast("long").alias("id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    valid_vectors = vectors.filter(
        isnotnull("id") & is_finite & exists("vector", lambda x: x != 0)
    )
    dimension = valid_vectors.agg(mode(size("vector"), deterministic=True)).first()[0]
    same_dim_vectors = valid_vectors.filter(size("vector") == lit(dimension))
    return materialize(
        same_dim_vectors.groupBy("id").agg(F.min("vector").alias("vector"))
    )


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index whose `postings` have `list`, `id` and `vector` columns.

    `sizes` counts the postings in each list; `home_sizes` does the same excluding replicas.
    """

    vectors: DataFrame
    postings: DataFrame
    graph: CentroidGraph
    sizes: np.ndarray
    home_sizes: np.ndarray
    tile_rows: int

    def search(self, queries: DataFrame, k: int, ratio: float) -> DataFrame:
        """Return the approximate top `k` per query as `query_id`, one-based `rank`, `id`, `score`.

        Queries must be valid vectors with the index's dimension. A vector with the query's own id
        is excluded, and ties go to the smaller id. If there are fewer than `k` candidates, all are
        returned. The result is empty if there are no queries or the index is empty.
        """
        queries = queries if self.sizes.any() else queries.limit(0)
        select_lists = partial(
            _select_probe_lists, self.graph, ratio, self.home_sizes, k + 1
        )
        probes = materialize(
            map_batches(queries, select_lists, _LIST_ASSIGNMENT_SCHEMA)
        )
        probe_counts = _counts_by_list(probes, len(self.sizes))
        n_shards, n_blocks = (
            _lookup_by_list(np.ceil(n / self.tile_rows))
            for n in (self.sizes, probe_counts)
        )

        def assign_tiles(
            df: DataFrame,
            salt_column: str,
            n_salts: Column,
            replica_column: str,
            n_replicas: Column,
        ):
            return (
                df.filter(n_replicas > 0)
                .select(
                    "list",
                    "id",
                    "vector",
                    pmod(xxhash64("id"), n_salts).alias(salt_column),
                )
                .withColumn(replica_column, explode(sequence(lit(0), n_replicas - 1)))
                .withColumn("is_query", lit(salt_column == "block"))
            )

        def score_tile(tile: pa.RecordBatch) -> list:
            is_query = tile["is_query"].to_numpy(zero_copy_only=False)
            return compute_tile_top_k(tile.filter(is_query), tile.filter(~is_query), k)

        tiles = assign_tiles(
            self.postings, "shard", n_shards, "block", n_blocks
        ).unionByName(assign_tiles(probes, "block", n_blocks, "shard", n_shards))
        return merge_top_k(
            map_groups(tiles, ["list", "shard", "block"], score_tile, TOP_K_SCHEMA), k
        )

    def exact_search(self, sample: pa.RecordBatch, k: int) -> DataFrame:
        """Run a brute-force version of `search` for a bounded sample of queries."""

        def score_batches(batches: Batches) -> Iterator[list]:
            return (
                compute_tile_top_k(sample, batch, k)
                for batch in _slice_batches(batches)
            )

        return merge_top_k(map_batches(self.vectors, score_batches, TOP_K_SCHEMA), k)

    def ratio_for_recall(self, sample: pa.RecordBatch, k: int, recall: float) -> float:
        """Return the smallest probe ratio that achieves `recall` on the sample queries."""
        ground_truth = self.exact_search(sample, k).select("query_id", "id")
        # Safe to broadcast and collect: at most k rows per sample query.
        neighbour_lists = self.postings.join(broadcast(ground_truth), "id").groupBy(
            "query_id", "id"
        )
        neighbour_lists = neighbour_lists.agg(collect_list("list")).collect()
        if not neighbour_lists:
            return 1.0
        distances = squared_distances(_to_query_points(sample), self.graph.centres)
        ratios_by_query = dict(
            zip(sample["id"].to_pylist(), self.graph.ratios(distances))
        )
        required_ratios = [
            ratios_by_query[query_id][list_ids].min()
            for query_id, _, list_ids in neighbour_lists
        ]
        return (
            float(np.quantile(required_ratios, recall, method="higher"))
            * _ROUNDING_TOLERANCE
        )

    def recall(self, results: DataFrame, sample: pa.RecordBatch, k: int) -> float:
        """Return the recall@k of `results` on the sample, or 1 if it has no true neighbours."""
        ground_truth = self.exact_search(sample, k).select("query_id", "id")
        joined = ground_truth.join(results, ["query_id", "id"], "left")
        return joined.agg(
            coalesce(avg(isnotnull("rank").cast("int")), lit(1.0))
        ).first()[0]


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Index every row of a DataFrame from `filter_valid_vectors`, which may be empty."""
    norm = aggregate("vector", lit(0.0), lambda acc, x: hypot(acc, x))
    count, max_norm = vectors.agg(F.count("*"), F.max(norm)).first()
    centroids = sample = np.zeros((1, 1), np.float32)
    if count:
        sample = _to_index_points(draw(vectors, settings.sample_rows), max_norm)
        n_lists = min(
            math.ceil(count / settings.list_rows), settings.max_lists, len(sample)
        )
        centroids = fit_balanced_centroids(sample, n_lists)
    graph = CentroidGraph.over(centroids, sample)

    postings = materialize(
        map_batches(
            vectors,
            partial(_build_postings, graph, max_norm, settings),
            _POSTING_SCHEMA,
        )
    )
    sizes = _counts_by_list(postings, len(graph.centres))
    primary_sizes = _counts_by_list(postings.filter("is_home"), len(graph.centres))
    return VectorIndex(
        vectors, postings, graph, sizes, primary_sizes, settings.tile_rows
    )


def draw(vectors: DataFrame, max_rows: int, seed: int = 0) -> pa.RecordBatch:
    """Return a deterministic sample of at most `max_rows` vectors."""
    id_hash = xxhash64(lit(seed), "id")
    # Pre-filter by hash so that each task does not send a full sample of its own.
    fraction = (2 * max_rows + 100) / max(vectors.count(), 1)
    sample = (
        vectors.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash)
        .limit(max_rows)
        .toArrow()
    )
    return pa.record_batch(
        {name: sample[name].combine_chunks() for name in ("id", "vector")}
    )


def _to_index_points(batch: pa.RecordBatch, longest: float) -> np.ndarray:
    scaled = (as_matrix(batch) / longest).astype(np.float32)
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def _to_query_points(batch: pa.RecordBatch) -> np.ndarray:
    vectors = as_matrix(batch)
    unit_vectors = vectors / np.hypot.reduce(np.abs(vectors), axis=1, keepdims=True)
    return np.pad(unit_vectors.astype(np.float32), [(0, 0), (0, 1)])


def _slice_batches(batches: Batches) -> Batches:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            yield batch.slice(start, _ROWS_PER_BATCH)


def _build_postings(
    graph: CentroidGraph, longest: float, settings: IndexSettings, batches: Batches
) -> Iterator[list]:
    for batch in _slice_batches(batches):
        list_ids = graph.homes(
            _to_index_points(batch, longest), settings.replicas, settings.border_ratio
        )
        row, replica = np.nonzero(list_ids >= 0)
        yield [
            list_ids[row, replica],
            batch["id"].take(row),
            batch["vector"].take(row),
            replica == 0,
        ]


def _select_probe_lists(
    graph: CentroidGraph, ratio: float, sizes: np.ndarray, least: int, batches: Batches
) -> Iterator[list]:
    for batch in _slice_batches(batches):
        rows, list_ids = graph.within(_to_query_points(batch), ratio, sizes, least)
        for chunk in np.array_split(np.arange(len(rows)), math.ceil(len(rows) / 8192)):
            yield [
                list_ids[chunk],
                batch["id"].take(rows[chunk]),
                batch["vector"].take(rows[chunk]),
            ]


def _counts_by_list(df: DataFrame, n_lists: int) -> np.ndarray:
    counts = dict(df.groupBy("list").count().collect())
    return np.array([counts.get(list_id, 0) for list_id in range(n_lists)])


def _lookup_by_list(values: np.ndarray) -> Column:
    # A single string literal keeps the plan small; the optimizer constant-folds it into an array.
    lookup_array = split(lit(",".join(map(str, values.astype(int)))), ",")
    return get(lookup_array.cast("array<long>"), "list")
