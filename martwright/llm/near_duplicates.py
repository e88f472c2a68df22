"""Near-duplicate detection: a MinHash LSH self-join on the Jaccard similarity of word n-grams.

1. Exact duplicates are collapsed into a single node.
2. Nodes are shuffled on their band hashes, which puts candidates into the same bucket.
3. Buckets with the same minimum node are grouped into a cell. Near duplicates share most of their
   buckets, so their texts are shuffled to a few cells instead of to every bucket.
4. Large cells are split into tiles, and a task compares two tiles on their full n-gram sets. Each
   pair is counted exactly once, in the cell of its first matching band.
5. Tasks return link counts and a spanning forest, never pairs. The forests merge into clusters.

Bucket size is not capped. Counting the links of n distinct near duplicates takes n * n comparisons,
spread over tasks of bounded size. Clustering alone takes far fewer: one probe tile of a large cell
is compared with all the others first, and the nodes it connects are not compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from martwright.llm.arrays import from_lists, to_lists
from martwright.llm.columns import text_digest, unique_column_name, text_or_empty
from martwright.llm.execution import (
    Batches,
    map_batches,
    map_groups,
    materialize,
    materialize_with_cleanup,
)
from martwright.llm.minhash import LSHBanding, jaccard_matrix, ngram_hashes
from martwright.operators.components import connected_components
from martwright.operators.ranking import add_running_total
from martwright.operators.sizing import get_shuffle_partitions

_SIGNATURE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "digest": pa.binary(),
        "bytes": pa.int32(),
        "bands": pa.list_(pa.int64()),
    }
)
_LINKS_SCHEMA = pa.schema({"node": pa.int64(), "root": pa.int64(), "links": pa.int64()})


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts are linked if their `width`-word n-gram sets have Jaccard similarity >= `threshold`.

    A pair exactly at the threshold is found with probability `recall`, which rises with similarity.
    The tile sizes bound per-task memory and do not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    tile_texts: int = 256
    tile_bytes: int = 2 << 20


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `class_id` and `n_links` for every row.

    `n_links` counts the other rows similar to this one. Clusters are the connected components of
    the similarity graph. `class_id` is the cluster's smallest id, or null if all its ids are null.
    Case and whitespace are ignored. A text shorter than one n-gram matches only the same words, so
    null and empty texts form one cluster. Texts are never truncated. Duplicate rows count as exact
    duplicates, other columns are ignored, and empty input gives empty output.
    """
    signatures = _compute_signatures(docs, similarity)
    clusters = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _cluster_texts(docs, signatures, similarity, _find_all_links),
    )
    return signatures.join(clusters, "digest", "left").select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep exactly one row per `cluster_near_duplicates` cluster, with its columns unchanged.

    The row with the smallest id is kept, with nulls last. Ties are broken by text digest, and
    arbitrarily among rows with the same id and text.
    """
    digest_column = unique_column_name(docs, "digest")
    rank_column = unique_column_name(docs, "place")
    clusters = materialize_with_cleanup(
        docs.sparkSession,
        lambda: _cluster_texts(
            docs,
            _compute_signatures(docs, similarity),
            similarity,
            _find_connecting_links,
        ),
    )
    digests_to_drop = clusters.filter(~col("leads")).select(
        col("digest").alias(digest_column)
    )
    # Spark applies the window limit in each task before the shuffle, so duplicates cause no skew.
    dedup_window = Window.partitionBy(digest_column).orderBy(asc_nulls_last("doc_id"))
    return (
        docs.withColumn(digest_column, text_digest())
        .withColumn(rank_column, row_number().over(dedup_window))
        .filter(col(rank_column) == 1)
        .join(digests_to_drop, digest_column, "left_anti")
        .drop(digest_column, rank_column)
    )


def _compute_signatures(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    banding = LSHBanding.for_recall(similarity.threshold, similarity.recall)

    def hash_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            hashes = banding.band_hashes(*ngram_hashes(batch["text"], similarity.width))
            bands = to_lists(hashes.ravel(), np.arange(len(hashes) + 1) * banding.bands)
            yield [batch["doc_id"], batch["digest"], batch["bytes"], bands]

    texts = _select_texts(docs).withColumn("bytes", length("text"))
    return materialize(map_batches(texts, hash_batches, _SIGNATURE_SCHEMA))


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"),
        text_digest().alias("digest"),
        text_or_empty().cast("binary").alias("text"),
    )


def _cluster_texts(
    docs: DataFrame,
    signatures: DataFrame,
    similarity: SimilaritySettings,
    find_links: Callable[..., DataFrame],
) -> DataFrame:
    """Return `digest`, `class_id`, `n_links` found and `leads` per duplicated or linked text."""
    nodes = materialize(
        signatures.groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.min("doc_id").alias("doc_id"),
            *(first(name).alias(name) for name in ("bytes", "bands")),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = _assign_cells(nodes)
    links = find_links(members, _get_candidate_texts(docs, nodes, members), similarity)
    components = connected_components(links.select("node", "root"))

    linked_nodes = materialize(
        nodes.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .select(
            "digest",
            coalesce("component", "node").alias("component"),
            (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
            struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest").alias("rank"),
        )
        .filter(col("n_links") > 0)
    )
    representatives = materialize(
        linked_nodes.groupBy("component").agg(F.min("rank").alias("leader"))
    )
    return linked_nodes.join(representatives, "component").select(
        "digest",
        col("leader.doc_id").alias("class_id"),
        "n_links",
        (col("digest") == col("leader.digest")).alias("leads"),
    )


def _assign_cells(nodes: DataFrame) -> DataFrame:
    """Return `cell`, `node`, `bytes` and the `own_bands` whose buckets put the node in that cell."""
    node_buckets = nodes.select(
        "node", "bytes", posexplode("bands").alias("band", "bucket")
    )
    shared_buckets = materialize(
        node_buckets.groupBy("bucket")
        .agg(F.min("node").alias("cell"), F.count("*").alias("size"))
        .filter(col("size") > 1)
    )
    members = node_buckets.join(shared_buckets, "bucket").groupBy(
        "cell", "node", "bytes"
    )
    return materialize(members.agg(collect_list("band").alias("own_bands")))


def _get_candidate_texts(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return one text per member. Each task deduplicates before the shuffle, which avoids skew."""
    candidates = nodes.join(members.select("node").distinct(), "node").drop("doc_id")
    texts = _select_texts(docs).dropDuplicates(["digest"])
    return materialize(
        texts.join(candidates, "digest").select("node", "copies", "bands", "text")
    )


def _find_all_links(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Find all links, counting each once per endpoint."""
    return _find_cell_links(members.withColumn("open", lit(True)), texts, similarity)


def _find_connecting_links(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Find links giving the same clusters as `_find_all_links`, skipping already connected pairs."""
    tile_counts = members.groupBy("cell").agg(
        _count_tiles(lit(True), similarity).alias("stride")
    )
    large_cell_members = members.join(
        materialize(tile_counts.filter(col("stride") > 2)), "cell"
    )
    is_probe = pmod(F.hash("node"), col("stride")) == 0
    probe_links = _find_cell_links(
        large_cell_members.withColumn("open", is_probe), texts, similarity
    )

    member_components = members.join(
        connected_components(probe_links.select("node", "root")), "node", "left"
    )
    component_sizes = (
        member_components.dropna(subset="component")
        .groupBy("cell", "component")
        .count()
    )
    largest = F.max(struct("count", "component"))["component"].alias("largest")
    with_largest = member_components.join(
        materialize(component_sizes.groupBy("cell").agg(largest)), "cell", "left"
    )
    is_open = isnull("component") | (col("component") != col("largest"))
    flagged_members = materialize(
        with_largest.select(*members.columns, is_open.alias("open"))
    )
    return probe_links.union(_find_cell_links(flagged_members, texts, similarity))


def _find_cell_links(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Find the links within each cell that have at least one endpoint flagged as `open`."""
    return materialize(
        _verify(_explode_tile_pairs(members, texts, similarity), similarity)
    )


def _count_tiles(condition: Column, similarity: SimilaritySettings) -> Column:
    """Return the number of tiles needed for the cell members that match `condition`."""
    count = count_if(condition)
    total_bytes = F.sum(when(condition, col("bytes")))
    fractional_tiles = greatest(
        count / similarity.tile_texts, total_bytes / similarity.tile_bytes
    )
    return least(ceil(fractional_tiles), count)


def _compute_cell_tiles(
    members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Compute each cell's `tiles`, its `open_tiles` (numbered first) and its tile pair offset."""
    open_tiles, closed_tiles = (
        _count_tiles(condition, similarity) for condition in (col("open"), ~col("open"))
    )
    cells = (
        members.groupBy("cell")
        .agg(open_tiles.alias("open_tiles"), (open_tiles + closed_tiles).alias("tiles"))
        .filter(col("open_tiles") > 0)
    )
    pair_counts = cells.withColumn("pairs", _count_tile_pairs("tiles"))
    running_totals = add_running_total(pair_counts, "pairs", ["tiles", "cell"])
    return materialize(
        running_totals.selectExpr(*cells.columns, "running - pairs AS earlier_pairs")
    )


def _count_tile_pairs(tiles_column: str) -> Column:
    n_open = f"least({tiles_column}, open_tiles)"
    return expr(f"{n_open} * {tiles_column} - {n_open} * ({n_open} - 1) DIV 2")


def _explode_tile_pairs(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Replicate each cell member and its text once per tile pair that it belongs to."""
    is_open, open_tiles, tiles = map(col, ("open", "open_tiles", "tiles"))
    node_hash = xxhash64("node")
    closed_tile = open_tiles + pmod(node_hash, greatest(tiles - open_tiles, lit(1)))
    tile = when(is_open, pmod(node_hash, open_tiles)).otherwise(closed_tile)
    n_pairs = when(is_open, tiles).otherwise(open_tiles)
    return (
        members.join(_compute_cell_tiles(members, similarity), "cell")
        .join(texts, "node")
        .withColumn("other", explode(sequence(lit(0), n_pairs - 1)))
        .select(
            *texts.columns,
            "cell",
            "own_bands",
            "earlier_pairs",
            "open_tiles",
            tile.alias("tile"),
            least(tile, "other").alias("low"),
            greatest(tile, "other").alias("high"),
        )
    )


def _verify(tile_pairs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def verify_group(group: pa.RecordBatch) -> list:
        jaccard = jaccard_matrix(*ngram_hashes(group["text"], similarity.width))
        adjacency = _candidate_pair_mask(group) & (jaccard >= similarity.threshold)
        node_ids = group["node"].to_numpy()
        has_links = adjacency.any(axis=1)
        link_counts = adjacency @ group["copies"].to_numpy()
        return [
            node_ids[has_links],
            node_ids[_find_component_roots(adjacency)][has_links],
            link_counts[has_links],
        ]

    # Assign groups round-robin, since hash partitioning would put several large ones in some tasks.
    n_tasks = get_shuffle_partitions(tile_pairs.sparkSession)
    pair_index = col("earlier_pairs") + _count_tile_pairs("high") + col("low")
    partitioned = tile_pairs.withColumn(
        "task", (pair_index % n_tasks).cast("int")
    ).repartitionById(n_tasks, "task")
    return map_groups(
        partitioned, ["task", "cell", "low", "high"], verify_group, _LINKS_SCHEMA
    )


def _candidate_pair_mask(group: pa.RecordBatch) -> np.ndarray:
    """Return a symmetric mask of the candidate pairs assigned to this group."""
    bands = group["bands"].flatten().to_numpy().reshape(group.num_rows, -1)
    own_bands, offsets = from_lists(group["own_bands"])
    own_band_mask = np.zeros(bands.shape, bool)
    own_band_mask[np.repeat(np.arange(group.num_rows), np.diff(offsets)), own_bands] = (
        True
    )

    is_same_tile = group["low"][0] == group["high"][0]
    join_side = group["node" if is_same_tile else "tile"].to_numpy()
    unmatched = join_side[:, None] != join_side
    candidates = np.zeros_like(unmatched)
    for hashes, is_own_band in zip(bands.T, own_band_mask.T):
        first_matches = unmatched & (hashes[:, None] == hashes)
        candidates |= first_matches & is_own_band
        unmatched &= ~first_matches
    return candidates


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component."""
    roots = np.full(len(adjacency), -1)
    for root in range(len(adjacency)):
        frontier = [root] if roots[root] < 0 else []
        while len(frontier):
            roots[frontier] = root
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots
