"""Connected components by random contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration gives the nodes new pseudo-random priorities. Every node points to the minimum-priority node in its
neighbourhood, is relabelled by following two such pointers, and the edges are contracted accordingly. This shrinks any
graph by a constant factor on average, so a chain of ``n`` nodes takes about ``log n`` iterations. High-degree nodes
cost no more than others, because the minimum uses partial aggregation and the joins are salted.

Before each iteration, every batch of edges is rewritten as star graphs with the same connectivity. Like partial
aggregation, this drops redundant edges before the shuffle. It also shortens the paths that have to be contracted.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tieout.operators.skew import lookup_join
from tieout.scratch import restage, stage, stage_if_large, stage_with_cleanup


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node in ``edges``, which has two non-null columns of the same type.

    ``component`` is an arbitrary representative node of the component.
    """
    return stage_with_cleanup(
        lambda: _compute_component_labels(edges.toDF("a", "b")), "components"
    )


def with_component(
    df: DataFrame, edges: DataFrame, node_col: str = "node"
) -> DataFrame:
    """Add a ``component`` column for the node in ``node_col``. An isolated node is its own component."""
    labels = connected_components(edges).withColumnRenamed("node", node_col)
    return lookup_join(df, labels, node_col, "left").withColumn(
        "component", F.coalesce("component", node_col)
    )


def union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge edges ``(a, b)`` into ``roots`` within a task, returning the smallest node connected to each node."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def _compute_component_labels(edges: DataFrame) -> DataFrame:
    edges = stage(_to_star_edges(edges, 0), "edges")
    relabel_maps = []
    while not relabel_maps or not edges.isEmpty():
        relabel_maps.append(
            stage(_compute_relabel_map(edges, len(relabel_maps)), "moves")
        )
        edges = restage(
            edges,
            _to_star_edges(_contract_edges(edges, relabel_maps[-1]), len(relabel_maps)),
            "edges",
        )

    labels = relabel_maps[-1].toDF("node", "component")
    for relabel_map in reversed(relabel_maps[:-1]):
        labels = lookup_join(
            relabel_map, labels.withColumnRenamed("node", "target"), "target", "left"
        )
        labels = labels.selectExpr("node", "coalesce(component, target) as component")
    return labels


def _draw(node_col: str, iteration: int) -> str:
    """Return a SQL expression for a node's pseudo-random priority in the given iteration."""
    return f"xxhash64({node_col}, {iteration})"


def _to_star_edges(edges: DataFrame, iteration: int) -> DataFrame:
    """Rewrite each component within a batch as a star centred on its minimum-priority node for ``iteration``.

    The output depends on batch boundaries, so it is nondeterministic. Stage it before any shuffle, where output from
    different attempts of the same task could be mixed.
    """

    def build_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            order = np.argsort(np.concatenate([batch["draw_a"], batch["draw_b"]]))
            encoded = (
                pa.concat_arrays([batch["a"], batch["b"]])
                .take(order)
                .dictionary_encode()
            )
            nodes = np.arange(len(encoded.dictionary))
            endpoints = np.empty_like(order)
            endpoints[order] = encoded.indices
            roots = union_find(nodes.copy(), *np.split(endpoints, 2))
            # Keep the self-loop of an otherwise isolated node so that the node is not dropped.
            mask = (roots != nodes) | (np.bincount(roots)[roots] == 1)
            yield pa.record_batch(
                {
                    "a": encoded.dictionary.take(roots[mask]),
                    "b": encoded.dictionary.filter(mask),
                }
            )

    hashed_edges = edges.distinct().selectExpr(
        "a", "b", *(f"{_draw(col, iteration)} as draw_{col}" for col in "ab")
    )
    return hashed_edges.mapInArrow(build_stars, edges.schema)


def _compute_relabel_map(edges: DataFrame, iteration: int) -> DataFrame:
    min_endpoint = F.least(
        *(
            F.expr(f"struct({_draw(col, iteration)} as draw, {col} as node)")
            for col in "ab"
        )
    )
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
    )
    parents = stage_if_large(
        endpoints.groupBy("node").agg(F.min("first")["node"].alias("via")), "hops"
    )
    return lookup_join(parents, parents.toDF("via", "target"), "via").drop("via")


def _contract_edges(edges: DataFrame, relabel_map: DataFrame) -> DataFrame:
    for col in "ab":
        edges = (
            lookup_join(edges, relabel_map, {col: "node"})
            .drop(col, "node")
            .withColumnRenamed("target", col)
        )
    return edges.filter("a != b").selectExpr("least(a, b) as a", "greatest(a, b) as b")
