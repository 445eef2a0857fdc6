"""Connected components of a stored edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.staging import staged


def components(edges: DataFrame) -> DataFrame:
    """(id, component) of every node of the edges (a, b): the smallest id that it reaches.

    Every round takes the smallest label among a node's neighbours and then
    follows that label to its own label, so chains shorten by half each time.
    Labels live in stored tables; only the number of changes reaches the driver.
    """
    both = staged(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = staged(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m")).select("id", F.least("id", "m").alias("component")), "labels")
    while True:
        nearest = both.join(labels, F.col("b") == F.col("id")).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(nearest, F.col("id") == F.col("a"), "left").select(
            "id", F.col("component").alias("before"), F.least("component", "near").alias("component")
        )
        lower = staged(lower, "labels")
        jump = lower.select(F.col("id").alias("at"), F.col("component").alias("far"))
        new = staged(
            lower.join(jump, F.col("component") == F.col("at"), "left").select("id", "before", F.least("component", "far").alias("component")), "labels"
        )
        if new.where(F.col("before") != F.col("component")).isEmpty():
            return new.select("id", "component")
        labels = new.select("id", "component")
