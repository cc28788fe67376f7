"""Connected components of a graph held in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorstats.llm.common import written


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the undirected edges (a, b).

    Every node takes the smallest label among itself and its neighbours, then the
    label of that label, so the distance covered doubles from round to round.
    Each round ends in a written table.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a"))).distinct()
    both = written(both, "component-edges")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "components")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        best = labels.join(near, "node").select("node", F.col("component").alias("old"), F.least("component", "near").alias("best"))
        next_ = labels.select(F.col("node").alias("best"), F.col("component").alias("further"))
        moved = best.join(next_, "best", "left").select("node", "old", F.least("best", "further").alias("component"))
        moved = written(moved, "components")
        labels = moved.select("node", "component")
        if moved.filter("component <> old").isEmpty():
            return labels
