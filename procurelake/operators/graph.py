"""Operators over links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.session import StageTables


def connected_components(links: DataFrame, stages: StageTables) -> DataFrame:
    """``id`` and ``component``, the smallest id that is reachable, of every id in ``links``.

    ``links`` has the columns ``src`` and ``dst`` of any ordered type; direction and repeats do
    not matter. Each pass takes the smallest label among an id's neighbours and then that label's
    own label, so a chain of n ids needs about log n passes. Every pass is an aggregation and
    two joins over tables in the checkpoint folder; no task holds a component. The joins are merges:
    stored labels are much smaller than in memory, where they need not fit.
    """
    back = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    edges = stages.write(links.select("src", "dst").unionByName(back).distinct(), "links")
    lowest = F.least(F.col("src"), F.min("dst"))
    labels = stages.write(edges.groupBy("src").agg(lowest.alias("label")).withColumnRenamed("src", "id"), "labels")
    while True:
        seen = edges.join(labels.withColumnRenamed("id", "dst").hint("merge"), "dst").groupBy(F.col("src").alias("id"))
        near = labels.join(seen.agg(F.min("label").alias("near")).hint("merge"), "id").select("id", "label", F.least("label", "near").alias("near"))
        far = labels.select(F.col("id").alias("near"), F.col("label").alias("far"))
        moved = near.join(far.hint("merge"), "near").select("id", F.least("near", "far").alias("label"), (F.least("near", "far") != F.col("label")).alias("moved"))
        moved = stages.write(moved, "labels")
        labels = moved.select("id", "label")
        if moved.where("moved").isEmpty():
            return labels.withColumnRenamed("label", "component")
