"""Connected components of a graph given by its links, without collecting either anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copiste.session import land


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (columns a and b); component is its smallest id.

    Each round, an id takes the smallest label among its neighbours, and then the label that
    its own label has. The rounds needed grow with the logarithm of the longest chain. Labels
    are written every round, so a lost executor costs one round at most.
    """
    both = land(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = land(both.groupBy("a").agg(F.min("b").alias("near")).select("a", F.least("a", "near").alias("label")), "labels")
    while True:
        near = both.join(labels.select(F.col("a").alias("b"), "label"), "b").groupBy("a").agg(F.min("label").alias("near"))
        step = labels.join(near, "a").select("a", "label", F.least("label", "near").alias("to"))
        jump = labels.select(F.col("a").alias("to"), F.col("label").alias("further"))
        step = step.join(jump, "to", "left").select(
            "a", F.least("to", F.coalesce("further", "to")).alias("to"), F.col("label").alias("was")
        )
        step = land(step, "labels")
        labels = step.select("a", F.col("to").alias("label"))
        if step.filter("to < was").isEmpty():
            return labels.select(F.col("a").alias("id"), F.col("label").alias("component"))
