"""Distributed connected components using minimum-neighbour hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from tastemap.llm.corpus import stage
from tastemap.operators.joins import salted_join


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, as (node, root).

    Expects edges (node, parent) with parent < node. Roots themselves get no output row. Each iteration
    redirects a node's edge from its smallest parent to the grandparent, and moves its other edges to
    that parent (algorithm A of Liu and Tarjan, "Simple concurrent labeling algorithms for connected
    components", 2019). The edge count never grows, and a path's length halves in every iteration.
    """
    edges = stage(edges.distinct())
    while True:
        min_parents = stage(edges.groupBy("node").agg(F.min("parent").alias("least")))
        grandparents = min_parents.select(
            col("node").alias("parent"), col("least").alias("grandparent")
        )
        joined = salted_join(edges, grandparents, "parent").join(min_parents, "node")

        is_min_parent = col("parent") == col("least")
        endpoints = when(is_min_parent, col("node")).otherwise(col("least")), coalesce(
            "grandparent", "parent"
        )
        changed = ~is_min_parent | col("grandparent").isNotNull()
        relinked = joined.select(
            greatest(*endpoints).alias("node"),
            least(*endpoints).alias("parent"),
            changed.alias("moved"),
        )
        next_edges = stage(
            relinked.where("node > parent")
            .groupBy("node", "parent")
            .agg(F.max("moved").alias("moved"))
        )
        edges = next_edges.drop("moved")
        if next_edges.where("moved").isEmpty():
            return edges.withColumnRenamed("parent", "root")
