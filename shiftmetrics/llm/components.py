"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links(a, b)`` with a common ``root`` per component.

    In each round every node joins the smallest node it is linked to, and the
    links move on to those. As nodes are hashes, each round removes a constant
    share of them, so the number of rounds grows with the logarithm of the
    largest component. Links never leave the cluster.
    """
    links = staged(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    steps: list[DataFrame] = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        step = staged(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
                      .select("node", F.least("node", "low").alias("root")), "component-steps")
        steps.append(step)
        ends = links.join(step.select(F.col("node").alias("a"), F.col("root").alias("x")), "a").join(
            step.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
        links = staged(ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    out = steps[0]
    for step in steps[1:]:
        out = (out.join(step.select(F.col("node").alias("root"), F.col("root").alias("next")), "root", "left")
               .select("node", F.coalesce("next", "root").alias("root")))
    return out
