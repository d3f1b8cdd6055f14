"""Page embeddings by iterated random projection (Chen et al., 2019).

Each page starts with a random vector, then repeatedly adds its neighbours' vectors and normalises.
Pages with overlapping neighbourhoods end up with high cosine similarity. This takes a few passes
over the edges and keeps all model state in DataFrame rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.functions.columns import total, unit_hash
from linkloom.operators.graph import Graph

DIMENSIONS = 32
PROPAGATION_STEPS = 3


def compute_page_embeddings(
    graph: Graph, dimensions: int = DIMENSIONS, steps: int = PROPAGATION_STEPS
) -> DataFrame:
    """Compute a unit ``vector`` for each ``title`` of a graph built from ``symmetrize_links``."""
    dim_cols = [f"axis_{index}" for index in range(dimensions)]
    sums = [F.sum(name).alias(name) for name in dim_cols]
    l2_norm = F.sqrt(total(F.col(name) * F.col(name) for name in dim_cols))
    normalised_cols = [(F.col(name) / F.col("length")).alias(name) for name in dim_cols]

    def normalise(sums_df: DataFrame) -> DataFrame:
        return sums_df.withColumn("length", l2_norm).select("title", *normalised_cols)

    def propagate(state: DataFrame) -> DataFrame:
        return normalise(graph.send(state).groupBy("title").agg(*sums))

    if steps > 0:
        initial_state = normalise(_initial_neighbour_sums(graph, dim_cols))
    else:
        initial_state = graph.sources().withColumns(
            {
                name: _random_component("title", seed)
                for seed, name in enumerate(dim_cols)
            }
        )
    return graph.repeat(initial_state, propagate, steps - 1).select(
        "title", F.array(*dim_cols).alias("vector")
    )


def _initial_neighbour_sums(graph: Graph, dim_cols: list[str]) -> DataFrame:
    """Sum the initial vectors of each page and its neighbours.

    Initial vectors are hashed from titles, so this step needs no message passing.
    """
    neighbours = graph.adjacency.select("title", F.explode("links").alias("neighbour"))
    sums = [
        (
            F.sum(_random_component("neighbour", seed))
            + _random_component("title", seed)
        ).alias(name)
        for seed, name in enumerate(dim_cols)
    ]
    return neighbours.groupBy("title").agg(*sums)


def _random_component(title_col: str, seed: int) -> Column:
    return unit_hash(title_col, seed) - 0.5
