"""Distributed connected components, for graphs that need not fit on a single machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.sources.scratch import stage


def connected_components(input_edges: DataFrame, staging_dir: str) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two node columns. In each iteration, a node takes its smallest neighbour as
    parent, shortcuts to its grandparent, and rewires its other edges to their endpoints' parents (based
    on Liu and Tarjan, 2019). High-degree nodes are only aggregated or joined; their edges are never
    collected. Each iteration is written to ``staging_dir``, so executor loss costs at most one iteration.
    """
    node_cols = input_edges.columns
    edges = input_edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    edges = stage(edges.filter("node != root").distinct(), staging_dir)
    while True:
        parents = stage(
            edges.groupBy("node").agg(F.min("root").alias("parent")), staging_dir
        )
        with_parents = edges.join(parents, "node").join(
            parents.toDF("root", "above"), "root", "left"
        )
        src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        dst = F.coalesce("above", "root")
        rewired = with_parents.select(
            F.greatest(src, dst).alias("node"),
            F.least(src, dst).alias("root"),
            F.expr("root != parent OR above IS NOT NULL").alias("moved"),
        )
        deduplicated = (
            rewired.filter("node != root")
            .groupBy("node", "root")
            .agg(F.max("moved").alias("moved"))
        )
        deduplicated = stage(deduplicated, staging_dir)
        edges = deduplicated.drop("moved")
        if deduplicated.filter("moved").isEmpty():
            return edges
