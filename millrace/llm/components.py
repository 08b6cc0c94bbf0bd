"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

Each step is a per-node minimum, partially aggregated before the shuffle, and a join that adaptive query execution can
split when a high-degree node causes skew. The edge count never grows, and the number of iterations is roughly
logarithmic even on a path graph.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import lookup_join
from millrace.storage import Store


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("other", "node"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    reversed_edges = edges.select("other", "node").toDF("node", "other")
    joined = lookup_join(reversed_edges, _min_neighbours(edges), ["node"], "left")
    return joined.select("other", F.coalesce("least", "node")).toDF("node", "other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = lookup_join(edges, _min_neighbours(edges), ["node"])
    source_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    return joined.select(source_node, "least").toDF("node", "other").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.count("*").alias("degree"), F.min("other").alias("least"))
    )
    return degrees.filter(
        (F.col("degree") > 1) & (F.col("least") < F.col("node"))
    ).isEmpty()


def connected_components(edges: DataFrame, store: Store) -> DataFrame:
    """Label each ``node`` with the minimum id in its ``component``, given ``edges`` as two columns of node ids.

    The minimum node of each component is omitted from the result. Each iteration is materialized with ``store``.
    """
    oriented_edges = edges.select(
        F.greatest(*edges.columns).alias("node"), F.least(*edges.columns).alias("other")
    )
    edges = store(oriented_edges.filter(F.col("node") != F.col("other")).distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")
