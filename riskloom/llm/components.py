"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import checkpointed


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Adjacency lists are never collected. Minima use partial aggregation, and both sides of each join are
    checkpointed, which lets adaptive query execution split the skewed partition of a high-degree node.
    """
    node_cols = edge_list.columns
    edges = _deduplicate_and_checkpoint(
        edge_list.select(
            F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
        )
    )
    while not _is_star_forest(edges):
        root_min_neighbours = _find_min_neighbours(edges).toDF("root", "lowest")
        edges = _deduplicate_and_checkpoint(
            edges.join(root_min_neighbours, "root", "left").select(
                "node", F.coalesce("lowest", "root").alias("root")
            )
        )
        min_neighbours = _find_min_neighbours(edges)
        sibling_edges = edges.join(min_neighbours, "node").select("root", "lowest")
        edges = _deduplicate_and_checkpoint(
            min_neighbours.union(sibling_edges).toDF("node", "root")
        )
    return edges


def _deduplicate_and_checkpoint(edges: DataFrame) -> DataFrame:
    return checkpointed(edges.where(F.col("node") != F.col("root")).distinct())


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return checkpointed(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node that points to a root appears in exactly one edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("edges")
    )
    return degrees.where((F.col("side") == 0) & (F.col("edges") > 1)).count() == 0
