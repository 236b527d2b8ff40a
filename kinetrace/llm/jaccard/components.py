"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least

from kinetrace.operators.skew import attach
from kinetrace.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges from ``node`` to a smaller ``root``.

    Component roots are omitted from the output. Each step needs only the minimum neighbour of each node,
    which is partially aggregated, so the edges of a high-degree node are never collected in a single task.
    """
    edges = materialize(
        edges.filter(col("node") > col("root")).select("node", "root").distinct(),
        "edges",
    )
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("root", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    nodes = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("root").alias("least"))
    )
    return nodes.filter((col("least") < col("node")) & (col("degree") > 1)).count() == 0


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.groupBy("node").agg(least("node", F.min("root")).alias("least")),
        "least-neighbours",
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    new_edges = attach(edges, min_neighbours, ["root"], "left").select(
        "node", coalesce("least", "root").alias("root")
    )
    return materialize(new_edges, "edges")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = _find_min_neighbours(edges)
    new_edges = (
        attach(edges, min_neighbours, ["node"])
        .select("root", "least")
        .union(min_neighbours)
        .toDF("node", "root")
    )
    return materialize(new_edges.filter(col("node") > col("root")).distinct(), "edges")
