"""Top-k inner product search per query: computed per tile, then merged across tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from martwright.llm.arrays import (
    from_lists,
    offsets_to_group_ids,
    run_offsets,
    to_lists,
)
from martwright.llm.execution import Batches, map_batches

TOP_K_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
_RANKED_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "rank": pa.int32(),
        "id": pa.int64(),
        "score": pa.float64(),
    }
)

# Relative tolerance, well above the floating-point error caused by a different summation order.
_ROUNDING_TOLERANCE = 1e-10


def as_matrix(batch: pa.RecordBatch) -> np.ndarray:
    """Return the `vector` column as a matrix with one row per record."""
    return batch["vector"].flatten().to_numpy().reshape(batch.num_rows, -1)


def compute_tile_top_k(
    queries: pa.RecordBatch, candidates: pa.RecordBatch, k: int
) -> list:
    """Return each query's top `k` candidates, excluding itself, as `TOP_K_SCHEMA` columns.

    Candidates are shortlisted with a matrix product. Its rounding depends on a vector's position in
    the tile, so scores are recomputed in dimension order to make equal vectors tie in every tile.
    """
    if not (queries.num_rows and candidates.num_rows):
        return [[], [], []]
    query_matrix = as_matrix(queries)
    candidate_matrix = as_matrix(candidates)
    query_ids = queries["id"].to_numpy()
    ids = candidates["id"].to_numpy()
    not_self = query_ids[:, None] != ids
    approx_scores = np.where(not_self, query_matrix @ candidate_matrix.T, -np.inf)
    kth = max(len(ids) - k, 0)
    tolerance = (
        _ROUNDING_TOLERANCE
        * np.abs(query_matrix).sum(axis=1)
        * np.abs(candidate_matrix).max()
    )
    thresholds = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
    query_idx, candidate_idx = np.nonzero(
        not_self & (approx_scores >= thresholds[:, None])
    )

    scores = np.zeros(len(query_idx))
    for a, b in zip(query_matrix.T.copy(), candidate_matrix.T.copy()):
        scores += a[query_idx] * b[candidate_idx]
    query_ids, _, ids, scores = _select_top_k(
        query_ids[query_idx], ids[candidate_idx], scores, k
    )
    offsets = run_offsets(query_ids)
    return [query_ids[offsets[:-1]], to_lists(ids, offsets), to_lists(scores, offsets)]


def merge_top_k(tile_results: DataFrame, k: int) -> DataFrame:
    """Merge `TOP_K_SCHEMA` rows into `query_id`, `rank`, `id` and `score`, deduplicating ids.

    Only a running top `k` is kept between batches, so memory does not grow with a query's rows.
    """

    def merge_partition(batches: Batches) -> Iterator[list]:
        pending = _select_top_k(
            np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), k
        )
        for batch in batches:
            ids, offsets = from_lists(batch["ids"])
            query_ids = batch["query_id"].to_numpy()[offsets_to_group_ids(offsets)]
            pending_query_ids, _, pending_ids, pending_scores = pending
            top_k = _select_top_k(
                np.append(pending_query_ids, query_ids),
                np.append(pending_ids, ids),
                np.append(pending_scores, from_lists(batch["scores"])[0]),
                k,
            )
            is_complete = top_k[0] != query_ids[-1]
            pending = [column[~is_complete] for column in top_k]
            yield [column[is_complete] for column in top_k]
        yield pending

    by_query = tile_results.repartition("query_id").sortWithinPartitions("query_id")
    return map_batches(by_query, merge_partition, _RANKED_SCHEMA)


def _select_top_k(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> list[np.ndarray]:
    order = np.lexsort((ids, -scores, query_ids))
    is_new_pair = np.zeros(len(order) + 1, bool)
    is_new_pair[run_offsets(query_ids[order])] = is_new_pair[
        run_offsets(ids[order])
    ] = True
    order = order[is_new_pair[:-1]]
    offsets = run_offsets(query_ids[order])
    ranks = np.arange(1, len(order) + 1) - offsets[offsets_to_group_ids(offsets)]
    order = order[ranks <= k]
    return [query_ids[order], ranks[ranks <= k], ids[order], scores[order]]
