"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each step merges every node into its lowest-hash neighbour and drops the resulting self-loops. A
step removes a constant fraction of the nodes regardless of topology, so a chain of any length takes
a logarithmic number of progressively cheaper steps. Adjacency lists are never collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, least

from martwright.operators.skew import HotKeys, lookup_join
from martwright.storage.scratch import materialize, materialize_and_clean_up

STEPS_PER_HASH = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node linked to another in the two-column `edges`.

    Each component is identified by one of its nodes.
    """
    return materialize_and_clean_up(edges.sparkSession, lambda: _contract_all(edges))


def _contract_all(edges: DataFrame) -> DataFrame:
    edges = materialize(_normalize_edges(edges.toDF("a", "b")))
    if edges.isEmpty():
        return edges.toDF("node", "component")

    steps = []
    while not edges.isEmpty():
        # Reuse the seed so that a hub merged into its lowest-hash neighbour then absorbs the rest.
        merges = materialize(
            _find_merge_targets(edges, seed=len(steps) // STEPS_PER_HASH)
        )
        steps.append(merges)
        edges = materialize(_contract(edges, merges))

    components = steps.pop().toDF("node", "component")
    for merges in reversed(steps):
        target_components = components.withColumnRenamed("node", "target")
        resolved = lookup_join(
            merges, target_components, "target", HotKeys(merges, "target")
        )
        components = resolved.select(
            "node", coalesce("component", "target").alias("component")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        expr(f"struct(xxhash64({seed}, {end}) AS rank, {end} AS id)")
        for end in ("a", "b")
    ]
    candidates = edges.select(
        expr("explode(array(a, b)) AS node"), least(*endpoints).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["id"].alias("target"))


def _contract(edges: DataFrame, merges: DataFrame) -> DataFrame:
    remapped = edges
    for end in ("a", "b"):
        remapped = lookup_join(
            remapped, merges.toDF(end, f"new_{end}"), end, HotKeys(edges, end)
        )
    return _normalize_edges(remapped.selectExpr("new_a AS a", "new_b AS b"))
