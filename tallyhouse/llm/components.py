"""Connected components, computed within a task using NumPy or across a table using Spark."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import lookup
from tallyhouse.storage.scratch import materialize


def merge_roots(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge new edges in place into ``roots``, which maps each node to the smallest node in its component."""
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014) until every component is a star.
    The number of steps is roughly logarithmic in the component size. A node's neighbours are only
    aggregated or joined, never collected, and each step is materialized to shared storage.
    """
    endpoints = F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias(
        "root"
    )
    edges = materialize(
        pairs.select(*endpoints).filter("node != root").distinct(), "links"
    )
    while True:
        symmetric_edges = edges.union(edges.select("root", "node")).toDF(
            "node", "other"
        )
        node_stats = symmetric_edges.groupBy("node").agg(
            F.least(F.min("other"), "node").alias("least"),
            F.count("*").alias("neighbours"),
        )
        # Only nodes with a smaller neighbour and at least one other neighbour have a minimum to propagate.
        inner_nodes = materialize(
            node_stats.filter("least < node AND neighbours > 1").drop("neighbours"),
            "inner-nodes",
        )
        if inner_nodes.isEmpty():
            return edges
        # Large-star: connect each node's larger neighbours to its smallest neighbour.
        large_star_edges = lookup(
            edges, inner_nodes.toDF("root", "least"), "root"
        ).select("node", F.coalesce("least", "root"))
        large_star_edges = materialize(large_star_edges.toDF("node", "root"), "links")
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        min_roots = large_star_edges.groupBy("node").agg(F.min("root").alias("least"))
        neighbour_edges = (
            lookup(large_star_edges, min_roots, "node", "inner")
            .filter("root != least")
            .select("root", "least")
        )
        edges = materialize(
            min_roots.union(neighbour_edges).toDF("node", "root").distinct(), "links"
        )
