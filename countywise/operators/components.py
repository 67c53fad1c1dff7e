"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from countywise.storage.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its ``component``, omitting that node itself.

    ``edge_list`` has one column per endpoint. This is the alternating algorithm of Kiveris et al.
    (2014): edges are relinked to smaller nodes until each component is a star. A chain of n nodes
    takes about log n iterations, and the number of edges never grows.
    """
    node_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges = edges.filter("high != low").withColumn("moved", F.lit(True))
    while True:
        observation = Observation()
        deduplicated = edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        edges = materialize(
            deduplicated.observe(observation, F.count_if("moved").alias("moved"))
        )
        if not observation.get["moved"]:
            return edges.select(
                F.col("high").alias("node"), F.col("low").alias("component")
            )
        edges = _link_to_min_neighbour(_link_to_grandparents(edges))


def _find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _link_to_grandparents(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    return edges.join(_find_min_neighbours(edges, "low"), "low", "left").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _link_to_min_neighbour(edges: DataFrame) -> DataFrame:
    """For each node with several smaller neighbours, link the others to the minimum one."""
    is_not_min = F.col("low") != F.col("least")
    return edges.join(_find_min_neighbours(edges, "high"), "high").select(
        F.when(is_not_min, F.col("low")).otherwise(F.col("high")).alias("high"),
        F.col("least").alias("low"),
        (F.col("moved") | is_not_min).alias("moved"),
    )
