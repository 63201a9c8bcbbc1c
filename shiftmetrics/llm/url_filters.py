"""Allow and block lists over host suffixes and path prefixes.

A URL is expanded into every combination of a host suffix (whole labels) and a
path prefix that a rule could name. The expressions meet the rules in an
equi-join on a short hash prefix; the full digest then confirms the match, and
the longest rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.text import indices, lower_ascii

# Rules broadcast at most (about 150 bytes each); beyond, the join shuffles.
MAX_BROADCAST_RULES = 1_000_000
HASH_PREFIX = 8


def url_host(url: Column) -> Column:
    """Lower-cased text between the first ``://`` and the next ``/``, ``?`` or ``#``."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def url_verdicts(pages: DataFrame, rules: DataFrame, default: str = "allow",
                 max_broadcast_rules: int = MAX_BROADCAST_RULES) -> DataFrame:
    """Judge each row of ``pages(page_id, url)`` by ``rules(rule, verdict)``.

    A rule is ``host/path``: it fits the host and its subdomains where the path
    starts with the rule's. The longest rule wins; of equally long ones that
    with the longer host, and ``block`` over other verdicts of the same rule.
    Without a fitting rule (also for null or malformed URLs) ``rule`` is null
    and the verdict is ``default``. Each input row gives one row.
    """
    listed = (rules.where(F.col("rule").isNotNull() & F.col("verdict").isNotNull()).groupBy("rule")
              .agg(F.when(F.bool_or(F.col("verdict") == "block"), "block").otherwise(F.min("verdict")).alias("named"))
              .withColumn("path_chars", F.length("rule") - F.length(F.substring_index("rule", "/", 1)))
              .withColumn("digest", F.sha2("rule", 256))
              .withColumn("prefix", F.substring("digest", 1, HASH_PREFIX)))
    lengths = listed.groupBy("path_chars").count().collect()
    if sum(r["count"] for r in lengths) <= max_broadcast_rules:
        listed = F.broadcast(listed)
    cuts = F.array(*[F.lit(r["path_chars"]) for r in lengths]).cast("array<int>")
    split = pages.select(F.monotonically_increasing_id().alias("row"), "page_id",
                         url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    labels = F.split("host", r"\.")
    hosts = F.transform(indices(F.size(labels)), lambda i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(F.filter(cuts, lambda n: n <= F.length("path")),
                        lambda n: F.substring(F.col("path"), F.lit(1), n))
    asked = split.select("*", F.explode_outer(
        F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))).alias("asked"))
    asked = (asked.withColumn("full", F.sha2("asked", 256))
             .withColumn("prefix", F.substring("full", 1, HASH_PREFIX)))
    fits = F.when(F.col("full") == F.col("digest"), F.struct(
        F.length("rule").alias("n"), (-F.col("path_chars")).alias("host_first"), "rule", "named"))
    return (asked.join(listed, "prefix", "left").groupBy("row", "page_id", "host", "path")
            .agg(F.max(fits).alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.named", F.lit(default)).alias("verdict")))
