"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.plans.scratch import Scratch
from gaugeline.plans.skew import join_summary


def connected_components(edge_list: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``node, component`` for a two-column edge list, where ``component`` is the smallest reachable id.

    The root (smallest node) of each component has no output row. Each iteration relinks a node's smaller
    neighbours to the smallest of them, then applies pointer jumping to replace parents with grandparents.
    This halves path lengths and converges when every component is a star. High-degree nodes do not
    cause skew, because they only pass through aggregations and joins that can split them.
    """
    edges = edge_list.select(
        F.greatest(*edge_list.columns).alias("node"),
        F.least(*edge_list.columns).alias("lower"),
    )
    edges = edges.filter(F.col("node") != F.col("lower"))
    while True:
        parents = edges.groupBy("node").agg(F.min("lower").alias("parent"))
        needs_relink = F.col("lower") != F.col("parent")
        relinked = join_summary(edges, parents, "node").select(
            F.when(needs_relink, F.col("lower")).otherwise(F.col("node")).alias("node"),
            "parent",
            needs_relink.alias("handed_over"),
        )
        ancestors = join_summary(
            relinked, parents.toDF("parent", "grandparent"), "parent", "left"
        )
        changed = F.bool_or(
            F.col("handed_over") | F.col("grandparent").isNotNull()
        ).alias("moved")
        edges = scratch.store(
            ancestors.groupBy(
                "node", F.coalesce("grandparent", "parent").alias("lower")
            ).agg(changed)
        )
        if edges.filter("moved").isEmpty():
            return edges.select("node", F.col("lower").alias("component"))


def with_component(df: DataFrame, node_column: str, components: DataFrame) -> DataFrame:
    """Add or replace ``component`` for the ids in ``node_column``. An isolated node is its own component."""
    joined = df.drop("component").join(
        components.withColumnRenamed("node", node_column), node_column, "left"
    )
    return joined.withColumn("component", F.coalesce("component", node_column))
