"""Exact triangle counts.

Each edge is oriented towards its higher-degree endpoint, which bounds every out-degree by sqrt(2E)
regardless of the original degree. Each triangle is found exactly once, by intersecting the oriented
adjacency lists of its two lowest-ordered vertices. Pairs of neighbours are never enumerated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.graph import Graph
from linkloom.operators.lineage import checkpoint


def triangle_counts(graph: Graph) -> DataFrame:
    """Compute ``neighbours``, ``triangles`` and ``clustering`` per ``title`` of an undirected graph."""
    degrees = graph.out_degrees().withColumnRenamed("out_degree", "neighbours")
    oriented_adjacency = checkpoint(_build_oriented_adjacency(graph, degrees))

    edges = oriented_adjacency.toDF("low", "above_low").withColumn(
        "title", F.explode("above_low")
    )
    joined = graph.hubs.join(
        edges.filter(F.size("above_low") > 1), oriented_adjacency, "title", ["low"]
    )
    common_neighbours = joined.select(
        "low", "title", F.array_intersect("above_low", "above").alias("tops")
    )
    triangle_vertices = common_neighbours.select(
        F.size("tops").alias("n_tops"),
        F.posexplode(F.concat(F.array("low", "title"), "tops")).alias("slot", "corner"),
    )
    n_triangles = F.when(F.col("slot") < 2, F.col("n_tops")).otherwise(1)
    counts = triangle_vertices.groupBy(F.col("corner").alias("title")).agg(
        F.sum(n_triangles).alias("triangles")
    )

    degree = F.col("neighbours").cast("double")
    clustering_coefficient = F.try_divide(2 * F.col("triangles"), degree * (degree - 1))
    return (
        degrees.join(counts, "title", "left")
        .fillna(0, ["triangles"])
        .withColumn("clustering", F.coalesce(clustering_coefficient, F.lit(0.0)))
    )


def _build_oriented_adjacency(graph: Graph, degrees: DataFrame) -> DataFrame:
    """Collect into ``above`` each ``title``'s neighbours that sort after it by (degree, title)."""
    edges = graph.adjacency.select(
        F.col("title").alias("other"), "out_degree", F.explode("links").alias("title")
    )
    is_higher_ordered = (F.col("out_degree") > F.col("neighbours")) | (
        (F.col("out_degree") == F.col("neighbours")) & (F.col("other") > F.col("title"))
    )
    return (
        graph.hubs.join(edges, degrees, "title", ["other"])
        .filter(is_higher_ordered)
        .groupBy("title")
        .agg(F.collect_list("other").alias("above"))
    )
