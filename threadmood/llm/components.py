"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a per-node minimum and a join, so no task holds an adjacency list or a component in
memory. The edge count never grows, and long chains converge in a logarithmic number of steps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadmood.llm.columns import join_aggregates
from threadmood.sources.folders import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in an edge list to the ``root`` of its component.

    The root is the smallest node in the component. Roots have no row of their own.
    """
    endpoints = F.greatest(*pairs.columns).alias("node"), F.least(*pairs.columns).alias(
        "root"
    )
    edges = materialize(
        pairs.select(*endpoints).where("node <> root").distinct(), "edges"
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")
    return edges


def with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's ``node``."""
    return df.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "lowest")
    joined = join_aggregates(edges, min_neighbours, "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    source_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        join_aggregates(edges, min_neighbours, "node")
        .select(source_node, "lowest")
        .toDF("node", "root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node is a root or has exactly one edge, which points to a root."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "root")).alias("is_root", "end")
    )
    role_counts = endpoints.groupBy("end").agg(
        (F.sum(1 - F.col("is_root")) + F.max("is_root")).alias("roles")
    )
    return (role_counts.agg(F.max("roles")).first()[0] or 0) <= 1
