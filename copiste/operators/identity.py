"""Connected components of student codes linked through shared national ids.

Codes and national ids form a bipartite graph. Every code starts labelled with itself;
each round, a national id takes the smallest label among its codes and every code the
smallest label among its national ids. Both steps are grouped aggregates with map-side
partial minimums, so a national id shared by a huge number of rows is still cheap. Each
round then lets every code take its label's own label (pointer jumping), which halves long
chains, so the number of rounds grows with the logarithm of a component's diameter. The
labels are checkpointed every round, and rounds stop when no label moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from copiste.session import cut_lineage


def identity_clusters(links: DataFrame) -> DataFrame:
    """Cluster of every code.

    ``links`` has code (non-null) and national_id (null when the row has none). Returns
    code, cluster_id (smallest code of the component by code point) and n_codes.
    """
    codes = links.select("code").distinct()
    edges = links.filter(F.col("national_id").isNotNull()).select("code", "national_id").distinct()
    edges = cut_lineage(edges)
    labels = cut_lineage(codes.withColumn("label", F.col("code")))
    while True:
        id_label = edges.join(labels, "code").groupBy("national_id").agg(F.min("label").alias("id_label"))
        offered = edges.join(id_label, "national_id").groupBy("code").agg(F.min("id_label").alias("offer"))
        step = labels.join(offered, "code", "left").select(
            "code",
            F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
            F.coalesce(F.col("offer") < F.col("label"), F.lit(False)).alias("moved"),
        )
        parents = step.select(F.col("code").alias("label"), F.col("label").alias("parent_label"))
        step = step.join(parents, "label", "left").select(
            "code",
            F.least(F.col("label"), F.coalesce(F.col("parent_label"), F.col("label"))).alias("label"),
            (F.col("moved") | F.coalesce(F.col("parent_label") < F.col("label"), F.lit(False))).alias("moved"),
        )
        step = cut_lineage(step)
        moved = step.filter(F.col("moved")).limit(1).count()
        labels = step.select("code", "label")
        if moved == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("n_codes"))
    return labels.join(sizes, "label").select("code", F.col("label").alias("cluster_id"), "n_codes")
