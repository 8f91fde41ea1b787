"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.llm.steps import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every end of a link ``(a, b)``; the component is its smallest node.

    Every pass gives a node the smallest label among its neighbours and itself,
    then the label of that label, so long chains shrink by half or more. Both
    steps are sums over keys or joins on small rows; no component is gathered.
    """
    both = stored(
        links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct(), "links"
    )
    labels = stored(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels"
    )
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        best = labels.join(near, "node").select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("component")
        )
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        best = best.join(jump, "component", "left")
        step = stored(best.select("node", "was", F.coalesce("next", "component").alias("component")), "labels")
        labels = step.select("node", "component")
        if not step.where("component < was").limit(1).count():
            return labels
