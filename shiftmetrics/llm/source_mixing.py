"""Mix sources to target weights by balanced sampling.

Every document of a source has the same expected number of copies: the source's
target over its size. Whole copies are taken outright. Which documents get one
more is settled by the cube method: inclusion probabilities move along
directions that change neither the expected number of documents nor the
expected number of words, until each is 0 or 1. The few documents that no such
direction can settle land last, smallest ones, with the least harm to the totals.

Sources are settled in blocks, so a source of any size is spread over many tasks;
only the handful of open documents of each block meet in the next level.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.llm.staging import staged

# Copies a document is taken at most, and the most a source may grow.
MAX_COPIES = 3
WEIGHTS = (1, 2, 3)
BLOCK_DOCS = 2_000
# Documents turned over at most to mend the words of a source after landing.
MAX_TURNS = 20
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Words to take from each source of ``sizes(source, size)``.

    Sources in code point order (null last) weigh ``weights`` in turn and share
    the sum of all sizes. What exceeds ``max_copies`` times a source's size goes
    to the others by weight. Returns ``source, source_size, target``. The
    windows hold one row per source.
    """
    listed = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    listed = listed.select("source", "source_size", F.get(F.array(*map(F.lit, weights)), turn).cast("double").alias("weight"),
                           (F.col("source_size") * max_copies).cast("double").alias("most"))
    # Fill all sources to a common level per weight; the fullest ones stop at their limit first.
    by_limit = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    listed = listed.withColumn("level", (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
                               / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    level = F.first(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level")), ignorenulls=True).over(everything)
    return listed.select("source", "source_size", F.least(F.col("weight") * level, "most").alias("target"))


def _step(p: list[float], u: tuple[float, ...], draw: float) -> list[float]:
    """Move ``p`` along ``u`` or against it until one entry is 0 or 1, keeping its expectation."""
    ahead = min((1 - a) / b if b > 0 else a / -b for a, b in zip(p, u) if b)
    back = min(a / b if b > 0 else (1 - a) / -b for a, b in zip(p, u) if b)
    by = ahead if draw * (ahead + back) < back else -back
    return [0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x for x in (a + by * b for a, b in zip(p, u))]


def cube_flight(p: np.ndarray, size: np.ndarray, draws: np.ndarray, land: bool) -> np.ndarray:
    """Settle inclusion probabilities while the sums of ``p`` and ``p * size`` stay.

    Two entries at most stay open. With ``land`` they are settled too: first
    keeping the words alone, then by a last draw, whose error is mended by
    turning over the documents that bring the words closest to their sum.
    """
    out = p.astype(float)
    free = np.flatnonzero((out > 0) & (out < 1))
    held: list[int] = []
    used = 0
    for i in free:
        held.append(int(i))
        while len(held) == 3:
            a, b, c = (float(size[k]) for k in held)
            u = (b - c, c - a, a - b) if a != b or b != c else (1.0, -1.0, 0.0)
            out[held] = _step([out[k] for k in held], u, draws[used])
            used += 1
            held = [k for k in held if 0 < out[k] < 1]
    if not land:
        return out
    while held:
        two = held[:2]
        u = (float(size[two[1]]), -float(size[two[0]])) if len(two) == 2 else (1.0,)
        out[two] = _step([out[k] for k in two], u, draws[used])
        used += 1
        held = [k for k in held if 0 < out[k] < 1]
    for _ in range(min(len(free), MAX_TURNS)):
        error = float(((out - p) * size).sum())
        turned = np.abs(error + np.where(out[free] > 0, -1, 1) * size[free])
        best = int(turned.argmin())
        if turned[best] >= abs(error):
            break
        out[free[best]] = 1 - out[free[best]]
    return out


def _settled(units: DataFrame, blocks: int, land: bool) -> DataFrame:
    """Run the flight in every block of every source."""
    def flight(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["size", "draw"], ascending=[False, True], kind="stable")
        rng = np.random.default_rng(int(block["draw"].iloc[0]))
        block["p"] = cube_flight(block["p"].to_numpy(), block["size"].to_numpy(), rng.random(len(block) + 3), land)
        return block

    most = F.greatest(F.lit(1), F.ceil(F.lit(blocks) * F.col("share"))).cast("int")
    return (units.withColumn("block", F.pmod(F.xxhash64("draw", F.lit(blocks)), most))
            .groupBy("source", "block").applyInPandas(flight, units.withColumn("block", F.lit(0).cast("long")).schema)
            .drop("block"))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES,
          block_docs: int = BLOCK_DOCS) -> DataFrame:
    """How often, and with how many words, each document enters the mix.

    Takes ``docs(doc_id, text, source)`` and returns ``doc_id, size, source_size,
    target, taken, copies``; a document is taken 0 to ``max_copies`` times.
    Draws come from hashes of the ids, so reruns agree. Rows that share an id are
    one document of their joint size in the first of their sources. Texts that
    are null or have no words are never taken.
    """
    sizes = staged(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
                   .groupBy("doc_id").agg(F.min("source").alias("source"), F.sum("size").alias("size")), "document-sizes")
    targets = source_targets(sizes, weights, max_copies)
    n = sizes.groupBy("source").count()
    most_docs = n.agg(F.max("count")).first()[0] or 0
    shares = targets.join(n, targets["source"].eqNullSafe(n["source"])).select(
        targets["source"].alias("of"), "source_size", "target", (F.col("count") / F.lit(max(most_docs, 1))).alias("share"))
    rate = F.least(F.col("target") / F.col("source_size"), F.lit(float(max_copies)))
    units = (sizes.join(shares, sizes["source"].eqNullSafe(shares["of"])).drop("of")
             .withColumn("rate", F.when(F.col("size") > 0, rate).otherwise(0.0))
             .withColumn("whole", F.floor("rate")).withColumn("p", F.col("rate") - F.col("whole"))
             .withColumn("draw", F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("mix")), 1)).drop("rate"))
    blocks, done = -(-most_docs // block_docs), []
    while blocks > 1:
        units = staged(_settled(units, blocks, land=False), "settled-documents")
        done.append(units.where((F.col("p") == 0) | (F.col("p") == 1)))
        units = units.where((F.col("p") > 0) & (F.col("p") < 1))
        blocks = -(-2 * blocks // block_docs)
    out = _settled(units, 1, land=True)
    for part in done:
        out = out.unionByName(part)
    copies = (F.col("whole") + F.col("p")).cast("long")
    return out.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))


def taken_documents(docs: DataFrame) -> DataFrame:
    """The documents that enter the mix, with the number of their ``copies``.

    Rows that share an id, or have none, are told apart by their texts; equal ones are taken
    equally often. Null and empty texts are never taken, and no rows give none.
    """
    key = F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(F.xxhash64("text")))
    mix = mixed(docs.select(key.alias("doc_id"), "text", "source")).where("copies > 0").select(F.col("doc_id").alias("key"), "copies")
    # Packed, so that no column of the documents can clash with those of the mix.
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    return rows.join(mix, "key").select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != "copies"], "copies")
