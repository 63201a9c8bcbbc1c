"""Corpus-wide counts for keys that are too many to ship one by one.

Documents are written once as blocks of a few megabytes. A block states its
distinct keys and their counts, sorted and packed, to the key ranges they belong
to; each range adds up what all blocks say and answers every block in the order
it asked. So a key costs a few bytes per block that holds it, however often it
occurs, and no task sees more than one range or one block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.staging import staged
from shiftmetrics.llm.word_hashes import slices

# Keys that a range holds on average; with few keys there are still enough ranges to spread the work.
RANGE_KEYS = 2_000_000
MIN_RANGE_BITS = 8

Keys = tuple[np.ndarray, np.ndarray]


def pack(numbers: np.ndarray) -> bytes:
    """Compress unsigned integers, bytes of equal weight side by side."""
    raw = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(raw.T).tobytes())


def unpack(data: bytes) -> np.ndarray:
    raw = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), dtype=np.uint8)
    return np.ascontiguousarray(raw.reshape(8, -1).T).view("<u8").ravel()


def counted(keys: np.ndarray, weights: np.ndarray | None = None) -> Keys:
    """Distinct keys in order and how often each occurs, or the sum of its weights."""
    if weights is None:
        return np.unique(keys, return_counts=True)
    order = np.argsort(keys, kind="stable")
    keys, weights = keys[order], weights[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(weights, starts) if len(keys) else weights


def write_blocks(docs: DataFrame) -> DataFrame:
    """Write ``docs`` (with a ``text``) as ``block, n_rows, n_bytes, rows``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text"):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                    out.write_batch(part)
                size = part.column("text").nbytes
                yield pa.RecordBatch.from_pydict({"block": [number], "n_rows": [part.num_rows], "n_bytes": [size],
                                                  "rows": [sink.getvalue().to_pybytes()]})
                number += 1

    return staged(docs.mapInArrow(cut, "block bigint, n_rows bigint, n_bytes bigint, rows binary"), "text-blocks")


def block_rows(data: bytes) -> pa.RecordBatch:
    with pa.ipc.open_stream(data) as stream:
        return stream.read_next_batch()


def each_row(batch: pa.RecordBatch) -> Iterator[dict]:
    """Rows as dicts, one at a time: a batch may hold many blocks."""
    for i in range(batch.num_rows):
        yield {name: column[i].as_py() for name, column in zip(batch.schema.names, batch.columns)}


def range_bits(n_keys: int) -> int:
    return max(MIN_RANGE_BITS, (n_keys // RANGE_KEYS).bit_length())


def asked(blocks: DataFrame, keys: Callable[[dict], Keys], bits: int, columns: tuple[str, ...] = ()) -> DataFrame:
    """What each block asks each range: packed steps between its sorted keys, and packed counts.

    ``keys`` gets a block as a dict of ``rows`` and further ``columns``, and must
    give the same answer whenever it is asked. Keys are spread over 64 bits; the
    upper ``bits`` name the range.
    """
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in each_row(batch):
                distinct, counts = keys(row)
                cuts = np.searchsorted(distinct >> np.uint64(64 - bits), np.arange((1 << bits) + 1).astype(np.uint64))
                filled = np.flatnonzero(np.diff(cuts))
                parts = [slice(cuts[i], cuts[i + 1]) for i in filled]
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array(filled, pa.int64()), "block": pa.array([row["block"]] * len(filled), pa.int64()),
                    "keys": pa.array([pack(np.diff(distinct[p], prepend=np.uint64(0))) for p in parts], pa.binary()),
                    "counts": pa.array([pack(counts[p]) for p in parts], pa.binary())})

    return blocks.select("block", "rows", *columns).mapInArrow(
        ask, "range bigint, block bigint, keys binary, counts binary")


def range_totals(messages: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Distinct keys of a range, their totals, and where each message's keys lie among them."""
    keys = [np.cumsum(unpack(k), dtype=np.uint64) for k in messages["keys"]]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, weights=np.concatenate([unpack(c) for c in messages["counts"]]), minlength=len(distinct))
    return distinct, totals.astype(np.uint64), np.split(place, np.cumsum([len(k) for k in keys])[:-1])


def answered(messages: DataFrame, reply: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """Totals for each block: ``block, answers`` and, once per range, its sums.

    ``reply`` turns the totals of a range's keys into what blocks are told.
    """
    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        distinct, totals, places = range_totals(group)
        told = reply(totals)
        out = pd.DataFrame({"range": group["range"], "block": group["block"], "answer": [pack(told[p]) for p in places]})
        out["n_keys"] = [int((totals > 0).sum())] + [0] * (len(out) - 1)
        out["n_total"] = [int(totals.sum())] + [0] * (len(out) - 1)
        return out

    return staged(messages.groupBy("range").applyInPandas(
        add_up, "range bigint, block bigint, answer binary, n_keys bigint, n_total bigint"), "range-answers")


def with_answers(blocks: DataFrame, answers: DataFrame, name: str) -> DataFrame:
    """Add to each block the answers to its keys, in the order of the ranges."""
    each = answers.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("range", "answer"))).alias("x"))
    return blocks.join(each.select("block", F.col("x.answer").alias(name)), "block", "left")


def told(answers: list[bytes] | None) -> np.ndarray:
    """One number per distinct key of the block, in key order."""
    return np.concatenate([unpack(a) for a in answers]) if answers else np.zeros(0, np.uint64)
