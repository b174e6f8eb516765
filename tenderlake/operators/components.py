"""Distributed connected components for graphs of any size."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, greatest, least, when

from tenderlake.operators.joins import with_group_aggregates
from tenderlake.sources.workspace import materialize, staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each connected `node` in edges (node, other) to the minimum node in its `component`.

    Large-star and small-star steps alternate until every component is a star; see Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014). No task holds a whole component or all
    the edges of one node. Leaves with a smaller neighbour, usually the majority of nodes, are
    excluded from the iterations and attached in a final step.
    """
    directed_edges = edges.filter(col("node") != col("other")).select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )
    with staged(
        directed_edges.distinct()
    ) as directed_edges, ExitStack() as staging_stack:
        leaf_edges = (
            _symmetrize_edges(directed_edges)
            .groupBy("node")
            .agg(F.min("other").alias("other"), count("*").alias("degree"))
            .filter((col("degree") == 1) & (col("node") > col("other")))
            .drop("degree")
        )
        with staged(leaf_edges) as leaf_edges:
            core_edges = directed_edges.join(leaf_edges, ["node", "other"], "left_anti")
            core_edges = staging_stack.enter_context(staged(core_edges))
            while not _is_star_forest(core_edges):
                with staging_stack.pop_all(), staged(
                    _large_star(core_edges)
                ) as large_star_edges:
                    core_edges = staging_stack.enter_context(
                        staged(_small_star(large_star_edges))
                    )
            star_edges = materialize(_large_star(core_edges.unionByName(leaf_edges)))
    roots = star_edges.select(col("other").alias("node"), "other").distinct()
    return star_edges.unionByName(roots).withColumnRenamed("other", "component")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.select("node", "other").union(edges.select("other", "node"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        with_group_aggregates(
            _symmetrize_edges(edges), "node", "other", lowest=F.min("other")
        )
        .filter(col("other") > col("node"))
        .select(col("other").alias("node"), least("node", "lowest").alias("other"))
        .distinct()
    )


def _small_star(directed_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("other") == col("lowest"), col("node")).otherwise(
        col("other")
    )
    return (
        with_group_aggregates(directed_edges, "node", "other", lowest=F.min("other"))
        .select(source_node.alias("node"), col("lowest").alias("other"))
        .distinct()
    )


def _is_star_forest(directed_edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    violates_star = bool_or(col("node") > col("other")) & (count("*") > 1)
    nodes = (
        _symmetrize_edges(directed_edges)
        .groupBy("node")
        .agg(violates_star.alias("tangled"))
    )
    return nodes.filter("tangled").isEmpty()
