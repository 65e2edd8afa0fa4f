"""Distributed connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchtally.operators.lookup import lookup, sample_for_skew
from branchtally.sources.scratch import Scratch


def connected_components(input_edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Map each node to the smallest node in its component, given edges between ``node`` and ``root``.

    The smallest node has no row of its own. In each iteration a node picks its smallest neighbour as parent, shortcuts
    to its grandparent, and moves its other edges to the parents (Liu and Tarjan, 2019), which halves path lengths.
    Only min aggregations and salted joins are used, so no task has to hold all the edges of one node.
    """
    edges = scratch.store(_orient_edges(input_edges), "links")
    while True:
        agg_exprs = F.min("root").alias("parent"), F.count("*").alias("links")
        parents = scratch.store(edges.groupBy("node").agg(*agg_exprs), "parents")
        internal_nodes = parents.join(
            parents.selectExpr("parent AS node").distinct(), "node", "left_semi"
        )
        if parents.filter("links > 1").isEmpty() and internal_nodes.isEmpty():
            return edges
        relinked = lookup(edges, parents, "node", spread_by="root")
        root_parents = parents.selectExpr("node AS root", "parent AS above")
        relinked = lookup(
            relinked,
            root_parents,
            "root",
            spread_by="node",
            key_sample=sample_for_skew(edges),
        )
        relinked = relinked.selectExpr(
            "IF(root = parent, node, parent) AS node", "coalesce(above, root) AS root"
        )
        previous_edges = edges
        edges = scratch.store(_orient_edges(relinked), "links")
        scratch.free(previous_edges, parents)


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.greatest("node", "root").alias("node"), F.least("node", "root").alias(
        "root"
    )
    return edges.filter("node != root").select(*endpoints).distinct()
