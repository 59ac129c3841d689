"""Connected components of a table of links, worked out by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) of every id in ``links`` (columns ``a``, ``b``).

    Every round, each id takes the smallest label among its neighbours and then the label
    of that label, so long chains shrink fast. Rounds end when nothing changes. Minima
    combine before they are shuffled, so ids with very many links do no harm.
    """
    both = stage(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
                 .filter("a <> b").distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("id")).agg(F.least(F.first("a"), F.min("b")).alias("label")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["id"]).groupBy("a").agg(F.min("label").alias("near")))
        closer = labels.join(near, F.col("id") == F.col("a")).select(
            "id", F.least("label", "near").alias("label"), F.col("label").alias("old"))
        closer = stage(closer, "labels")
        jump = closer.select(F.col("id").alias("label"), F.col("label").alias("next"))
        jumped = stage(closer.join(jump, "label", "left").select(
            "id", F.least("label", "next").alias("label"), "old"), "labels")
        if jumped.filter("label <> old").isEmpty():
            return jumped.select("id", F.col("label").alias("component"))
        labels = jumped.drop("old")
