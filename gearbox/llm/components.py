"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gearbox.llm.common import stored


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``id, component``: the smallest id that each linked id can reach.

    Every round takes the smallest label among an id's neighbours, then that label's own
    label, so chains of links shorten to a logarithm of their length.  Ends when no label
    changes.
    """
    ends = links.select(F.col(a).alias("id"), F.col(b).alias("other")).where("id <> other")
    both = stored(ends.union(ends.select("other", "id")).distinct(), "links")
    labels = stored(both.groupBy("id").agg(F.least(F.min("other"), F.col("id")).alias("component")), "components")
    while True:
        near = both.join(labels.select(F.col("id").alias("other"), "component"), "other").groupBy("id").agg(F.min("component").alias("near"))
        least = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        jump = labels.select(F.col("id").alias("component"), F.col("component").alias("further"))
        new = stored(least.join(jump, "component").select("id", F.least("component", "further").alias("component"), "old"), "components")
        labels = new.select("id", "component")
        if new.where("component <> old").isEmpty():
            return labels
