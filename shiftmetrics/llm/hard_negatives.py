"""Hard negatives for contrastive training, by a vertical scan of integer vectors.

An anchor's positives are the most similar vectors of its own label. Its hard
negatives are the most similar ones of other labels whose similarity lies in a
window below that of the positive: near enough to teach something, but not so near
that they are likely to be mislabelled.

Vectors are scanned by column, in the order of the anchor's largest components.
What the columns not yet read can add at most and at least, by their largest and
smallest values, rules out more and more rows, until exact scores decide among the rest.

Anchors and rows are dealt out in groups, and every pair of groups is a task. Both
kinds of group grow with the square root of the table, so no task holds all of either.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.llm.staging import staged

# Components are multiplied by this and rounded down. Beyond the limit they count as the limit.
SCALE = 256
LIMIT = 1 << 28
POSITIVES = 5
NEGATIVES = 10
# The window of a negative's score in percent of the positive's.
MIN_PERCENT = 30
MAX_PERCENT = 90
# Rows of a group, as a multiple of the square root of their number.
GROUP_FACTOR = 32
# Components of a block of rows, and columns read between two looks at what is ruled out.
BLOCK_VALUES = 1 << 20
STEP = 8

_FOUND = "anchor bigint, anchor_id bigint, slot int, slot_id bigint, slot_score bigint, found_id bigint, score bigint"


class Block(NamedTuple):
    """Rows by column, with each column's range."""

    columns: np.ndarray
    least: np.ndarray
    most: np.ndarray
    ids: np.ndarray
    labels: np.ndarray
    rows: np.ndarray


def vertical_scan(query: np.ndarray, block: Block, allowed: np.ndarray, windows: list[tuple[int, int]], k: int
                  ) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``block`` that can be among the ``k`` best within one of the windows, with their scores."""
    order = np.argsort(-np.abs(query), kind="stable")
    ends = np.stack([query * block.least, query * block.most])[:, order]
    # What the columns from each place on add at most and at least.
    more = np.append(np.cumsum(ends.max(axis=0)[::-1])[::-1], 0)
    less = np.append(np.cumsum(ends.min(axis=0)[::-1])[::-1], 0)
    left = np.flatnonzero(allowed)
    sums = np.zeros(len(left), dtype=np.int64)
    for start in range(0, len(order), STEP):
        for column in order[start:start + STEP]:
            sums += query[column] * block.columns[column][left]
        at = min(start + STEP, len(order))
        high, low = sums + more[at], sums + less[at]
        open_rows = np.zeros(len(left), dtype=bool)
        for least, most in windows:
            fits = (high >= least) & (low <= most)
            sure = low[(low >= least) & (high <= most)]
            if len(sure) > k:
                fits &= high >= np.partition(sure, len(sure) - k)[len(sure) - k]
            open_rows |= fits
        left, sums = left[open_rows], sums[open_rows]
    return left, sums


class Anchor:
    """An anchor with the best rows found so far in each of its slots (its positives, or one slot for all)."""

    def __init__(self, row: dict, k: int):
        self.row, self.k = row, k
        self.vector = np.array(row["vector"], dtype=np.int64)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(row["slots"])

    def scan(self, block: Block, same_label: bool) -> None:
        query = np.zeros(len(block.columns), dtype=np.int64)
        shared = min(len(query), len(self.vector))
        query[:shared] = self.vector[:shared]
        allowed = ((block.labels == self.row["label"]) == same_label) & (block.rows != self.row["row"])
        windows = [(int(scores[-1]) if len(scores) == self.k else slot["least"], slot["most"])
                   for slot, (scores, _) in zip(self.row["slots"], self.best)]
        left, sums = vertical_scan(query, block, allowed, windows, self.k)
        for i, (least, most) in enumerate(windows):
            hit = (sums >= least) & (sums <= most)
            scores = np.concatenate([self.best[i][0], sums[hit]])
            ids = np.concatenate([self.best[i][1], block.ids[left[hit]]])
            first = np.lexsort((ids, -scores))[:self.k]
            self.best[i] = scores[first], ids[first]

    def found(self) -> Iterator[tuple]:
        for i, (slot, (scores, ids)) in enumerate(zip(self.row["slots"], self.best)):
            for score, other in zip(scores.tolist(), ids.tolist()):
                yield self.row["row"], self.row["vec_id"], i, slot["id"], slot["score"], other, score


def _blocks(batch: pa.RecordBatch) -> Iterator[Block]:
    """Cut a batch into blocks; shorter vectors end in zeros."""
    lengths = batch.column("vector").value_lengths().to_numpy()
    width = int(lengths.max(initial=0))
    size = max(1, BLOCK_VALUES // max(1, width))
    for start in range(0, batch.num_rows, size):
        part, own = batch.slice(start, size), lengths[start:start + size]
        matrix = np.zeros((len(own), width), dtype=np.int64)
        matrix[np.arange(width) < own[:, None]] = part.column("vector").flatten().to_numpy()
        columns = np.ascontiguousarray(matrix.T)
        yield Block(columns, matrix.min(axis=0), matrix.max(axis=0),
                    *[part.column(c).to_numpy() for c in ("vec_id", "label", "row")])


def _best(anchors: DataFrame, rows: DataFrame, groups: tuple[int, int], same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows for every slot of every anchor, numbered by ``rank``."""
    anchor_groups, row_groups = groups

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors: list[Anchor] = []
        for batch in batches:
            asks = batch.column("slots").is_valid()
            anchors += [Anchor(row, k) for row in batch.filter(asks).to_pylist()]
            for block in _blocks(batch.filter(pc.invert(asks))):
                for anchor in anchors:
                    anchor.scan(block, same_label)
        schema = pa.schema([(name, pa.int32() if kind == "int" else pa.int64())
                            for name, kind in (c.split() for c in _FOUND.split(", "))])
        for anchor in anchors:
            found = list(zip(*anchor.found()))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(found, schema)], schema=schema)

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    place = F.xxhash64("row")
    asked = anchors.withColumn("other", each(row_groups)).withColumn(
        "cell", F.pmod(place, F.lit(anchor_groups)) * row_groups + F.col("other"))
    given = rows.withColumn("slots", F.lit(None).cast(anchors.schema["slots"].dataType)).withColumn(
        "other", each(anchor_groups)).withColumn("cell", F.col("other") * row_groups + F.pmod(place, F.lit(row_groups)))
    # Anchors come first in every task, and rows then pass by in batches.
    cells = (asked.unionByName(given).repartitionById(anchor_groups * row_groups, F.col("cell").cast("int"))
             .sortWithinPartitions(F.col("slots").isNull()).select("row", "vec_id", "label", "vector", "slots"))
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "found_id")
    return cells.mapInArrow(scan, _FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def integer_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows that have all three, with finite components only."""
    value = lambda x: x.cast("double")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(value(x)) < float("inf"), F.lit(False)))
    scaled = F.transform("embedding", lambda x: F.floor(F.greatest(F.least(value(x) * SCALE, F.lit(float(LIMIT))), F.lit(-float(LIMIT)))).cast("int"))
    return (embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), scaled.alias("vector")))


def hard_negatives(embeddings: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   min_percent: int = MIN_PERCENT, max_percent: int = MAX_PERCENT) -> DataFrame:
    """Mine negatives for the rows of ``embeddings(vec_id, embedding, label)`` where ``is_anchor`` holds.

    Scores are inner products of the vectors scaled to integers. Per anchor and each of its
    ``positives`` best rows of the same label, the ``negatives`` best rows of other labels whose score
    lies between ``min_percent`` and ``max_percent`` of the positive's are returned: ``anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score``. Ties go to the smaller id.

    Rows with a null id, label, vector or component, or one that isn't finite, take no part. An anchor
    without positives, or a positive without negatives, gives no row; a negative positive score has an empty window.
    Vectors of different lengths are compared as if the shorter one ended in zeros. Rows that share an id count as rows of their own,
    and only the anchor's own row is no positive of it. Other columns are ignored.
    """
    vectors = integer_vectors(embeddings).withColumn("row", F.monotonically_increasing_id())
    vectors = staged(vectors, "integer-vectors")
    anchors = vectors.where(is_anchor)
    n, n_anchors = vectors.count(), anchors.count()
    side = GROUP_FACTOR * math.sqrt(max(1, n))
    groups = max(1, math.ceil(n_anchors / side)), max(1, math.ceil(n / side))

    def slot(number: Column, score: Column, least: Column, most: Column) -> Column:
        return F.struct(number.cast("long").alias("id"), score.cast("long").alias("score"),
                        least.cast("long").alias("least"), most.cast("long").alias("most"))

    edge = F.lit((1 << 63) - 1)
    anyone = F.array(slot(F.lit(0), F.lit(0), -edge, edge))
    near = _best(anchors.withColumn("slots", anyone), vectors, groups, True, positives)
    # Integer bounds of the window: rounded up below and down above.
    score = F.col("score")
    windows = near.groupBy(F.col("anchor").alias("row")).agg(F.array_sort(F.collect_list(F.struct("rank", slot(
        F.col("found_id"), score, F.ceil(score * min_percent / F.lit(100).cast("decimal(3,0)")),
        F.floor(score * max_percent / F.lit(100).cast("decimal(3,0)"))).alias("slot")))).alias("ranked"))
    asking = staged(anchors.join(windows.select("row", F.col("ranked.slot").alias("slots")), "row"), "anchors-with-positives")
    return _best(asking, vectors, groups, False, negatives).select(
        "anchor_id", F.col("slot_id").alias("positive_id"), "rank", F.col("found_id").alias("negative_id"),
        F.col("slot_score").alias("positive_score"), F.col("score").alias("negative_score"))
