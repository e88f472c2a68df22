"""Balanced clustering and a centroid graph for approximate nearest neighbour search."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from martwright.llm.arrays import sizes_to_offsets

DEGREE = 16
ENTRY_POINTS = 16
MIN_BEAM = 16

_SPLIT_STEPS = 8
_REFINEMENTS = 4
_MATMUL_BATCH_ROWS = 512
_EPSILON = 1e-6


def fit_balanced_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Return the centroids of `num_clusters` similarly sized clusters of `sample`.

    The sample is recursively bisected using 2-means with fixed split sizes. A few iterations of
    Lloyd's algorithm then refine the boundaries set by the early splits.
    """
    clusters = _bisect_clusters(sample, num_clusters, np.random.default_rng(0))
    centroids = np.array([cluster.mean(axis=0) for cluster in clusters])
    for _ in range(_REFINEMENTS):
        labels = _exact_nearest(sample, centroids, 1)[:, 0]
        sizes = np.bincount(labels, minlength=num_clusters)
        sums = np.add.reduceat(
            sample[np.argsort(labels)], sizes_to_offsets(sizes[sizes > 0])[:-1]
        )
        centroids[sizes > 0] = sums / sizes[sizes > 0, None]
    return centroids


@dataclass(frozen=True)
class CentroidGraph:
    """A k-nearest-neighbour graph of centroids, with a ring of `edges` to keep it connected.

    `usual_distance` is the median squared distance from a sample point to its nearest centroid.
    """

    centres: np.ndarray
    edges: np.ndarray
    usual_distance: float

    @classmethod
    def over(cls, centroids: np.ndarray, sample: np.ndarray) -> CentroidGraph:
        """Deduplicate the centroids fitted to `sample` and build their graph."""
        centroids = np.unique(centroids, axis=0)
        edges = _exact_nearest(centroids, centroids, min(DEGREE + 1, len(centroids)))
        ring = np.roll(np.arange(len(centroids)), -1)
        missing_ring_edge = (edges != ring[:, None]).all(axis=1)
        edges[missing_ring_edge, -1] = ring[missing_ring_edge]
        diffs = sample - centroids[_exact_nearest(sample, centroids, 1)[:, 0]]
        return cls(
            centroids,
            edges,
            max(float(np.median(np.square(diffs).sum(axis=1))), _EPSILON),
        )

    def ratios(self, distances: np.ndarray) -> np.ndarray:
        """Convert squared `distances` to multiples of each point's nearest Euclidean distance.

        The nearest squared distance is floored at `usual_distance`. Otherwise points in dense
        regions would need a ratio so large that all other points would probe every posting list.
        """
        min_distances = np.maximum(
            distances.min(axis=1, keepdims=True), self.usual_distance
        )
        return np.sqrt(distances / min_distances)

    def nearest(
        self, points: np.ndarray, beam: int = MIN_BEAM
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `beam` centroid IDs and squared distances found per point, nearest first.

        Beam search is vectorized across points. Each iteration expands the nearest unexpanded
        centroids, until every centroid in the beam has been expanded.
        """
        n_nodes = len(self.centres)
        beam = min(beam, n_nodes)
        entries = np.linspace(
            0, n_nodes, min(max(ENTRY_POINTS, beam), n_nodes), False
        ).astype(int)
        ids = np.tile(entries, (len(points), 1))
        visited = np.zeros((len(points), n_nodes), bool)
        visited[:, entries] = True
        dists = squared_distances(points, self.centres[entries])
        dists, ids, expanded = _select_nearest(
            beam, dists, ids, np.zeros(ids.shape, bool)
        )

        n_expand = max(beam // MIN_BEAM, 1)
        while len(rows := np.flatnonzero(~expanded.all(axis=1))):
            frontier = (
                rows[:, None],
                np.argsort(expanded[rows], axis=1, kind="stable")[:, :n_expand],
            )
            expanded[frontier] = True
            adj_ids = np.sort(self.edges[ids[frontier]].reshape(len(rows), -1), axis=1)
            is_new = ~visited[rows[:, None], adj_ids] & (
                np.diff(adj_ids, axis=1, prepend=-1) > 0
            )
            visited[rows[:, None], adj_ids] = True
            diffs = points[rows[np.nonzero(is_new)[0]]] - self.centres[adj_ids[is_new]]
            adj_dists = np.full(adj_ids.shape, np.inf, dists.dtype)
            adj_dists[is_new] = np.einsum("ij,ij->i", diffs, diffs)
            merged = zip(
                (dists[rows], ids[rows], expanded[rows]), (adj_dists, adj_ids, ~is_new)
            )
            dists[rows], ids[rows], expanded[rows] = _select_nearest(
                beam, *map(np.hstack, merged)
            )
        return ids, dists

    def homes(self, points: np.ndarray, replicas: int, ratio: float) -> np.ndarray:
        """Return the posting lists that each point is assigned to, nearest first, padded with -1.

        Boundary points are replicated to centroids within `ratio` times the nearest distance. A
        centroid occluded by one already selected is skipped, since the two are probed together.
        """
        ids, dists = (array[:, :replicas] for array in self.nearest(points))
        selected = dists <= ratio**2 * dists[:, :1]
        centroids = self.centres[ids]
        for rank in range(1, ids.shape[1]):
            centroid_dists = np.square(
                centroids[:, :rank] - centroids[:, rank, None]
            ).sum(axis=2)
            occluded = centroid_dists + dists[:, :rank] <= dists[:, rank, None]
            selected[:, rank] &= ~(selected[:, :rank] & occluded).any(axis=1)
        return np.where(selected, ids, -1)

    def within(
        self, points: np.ndarray, ratio: float, sizes: np.ndarray, min_candidates: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (point, centroid) index pairs within `ratio` times the point's nearest distance.

        More centroids are added until their `sizes` total at least `min_candidates`. The beam width
        doubles while every centroid in the beam qualifies, so the number of centroids is uncapped.
        """
        rows = np.arange(len(points))
        beam = 2 * MIN_BEAM
        pairs = []
        while len(rows):
            ids, dists = self.nearest(points[rows], beam)
            preceding_size = np.cumsum(sizes[ids], axis=1) - sizes[ids]
            selected = (self.ratios(dists) <= ratio) | (preceding_size < min_candidates)
            done = ~selected[:, -1] | (beam >= len(self.centres))
            row_idx, col_idx = np.nonzero(selected & done[:, None])
            pairs.append((rows[row_idx], ids[row_idx, col_idx]))
            rows, beam = rows[~done], 2 * beam
        return tuple(map(np.concatenate, zip(*pairs)))


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between points and centroids."""
    squared_norms = np.square(points).sum(axis=1)[:, None] + np.square(centroids).sum(
        axis=1
    )
    return np.maximum(squared_norms - 2 * points @ centroids.T, 0)


def _select_nearest(
    k: int, distances: np.ndarray, *arrays: np.ndarray
) -> list[np.ndarray]:
    order = np.argsort(distances, axis=1)[:, :k]
    return [
        np.take_along_axis(values, order, axis=1) for values in (distances, *arrays)
    ]


def _exact_nearest(points: np.ndarray, centroids: np.ndarray, k: int) -> np.ndarray:
    """Return the IDs of each point's `k` nearest centroids, with the farthest of them last."""
    nearest = np.empty((len(points), k), np.int32)
    for start in range(0, len(points), _MATMUL_BATCH_ROWS):
        rows = slice(start, start + _MATMUL_BATCH_ROWS)
        distances = squared_distances(points[rows], centroids)
        nearest[rows] = np.argpartition(distances, k - 1, axis=1)[:, :k]
    return nearest


def _bisect_clusters(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> list[np.ndarray]:
    if k == 1:
        return [points]
    left_k = k // 2
    split_idx = len(points) * left_k // k
    direction = rng.standard_normal(points.shape[1], points.dtype)
    for _ in range(_SPLIT_STEPS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_idx]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect_clusters(left, left_k, rng) + _bisect_clusters(
        right, k - left_k, rng
    )
