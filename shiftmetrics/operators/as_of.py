"""As-of joins: what held at a given time, out of a list of changes.

Changes are few per key (a machine is moved, a mine changes its status), so they
are turned into spans that end where the next one begins. Facts then join on the
key and the span around their time: an ordinary equi-join with a range condition,
which spreads over the cluster by key and needs no sorted merge of the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def spans(changes: DataFrame, key: str, since: str, tie: str, values: list[str]) -> DataFrame:
    """``key, since, until`` and ``values`` of every change; ``until`` is exclusive, and NULL for the last one.

    Of several changes at the same time the one with the largest ``tie`` holds. Changes
    without a key or time never hold.
    """
    latest = (changes.where(F.col(key).isNotNull() & F.col(since).isNotNull())
              .groupBy(F.col(key).alias("span_key"), F.col(since).alias("since"))
              .agg(F.max(F.struct(F.col(tie).alias("_tie"), *values)).alias("v")))
    following = F.lead("since").over(Window.partitionBy("span_key").orderBy("since"))
    return latest.select("span_key", "since", following.alias("until"), *[F.col(f"v.{c}").alias(c) for c in values])


def join_as_of(facts: DataFrame, changes: DataFrame, key: str, time: str) -> DataFrame:
    """Every row of ``facts`` with the values of ``spans`` that held at ``time``; NULL where nothing did."""
    held = ((F.col(key) == F.col("span_key")) & (F.col(time) >= F.col("since"))
            & (F.col("until").isNull() | (F.col(time) < F.col("until"))))
    return facts.join(changes, held, "left").drop("span_key", "since", "until")
