"""Remove passages that repeat anywhere in the corpus.

A passage is a run of consecutive words. A first pass counts cells: every block
of documents sketches its windows as counts of hash cells, and the merged
sketches overestimate how often each window occurs, never under. Only windows
estimated to repeat are grouped exactly in a second pass, and the words inside
windows that do repeat are removed.

The sketch has one wide row that grows with the corpus. As it is kept sparse,
a wide row costs less than several narrow ones of the same error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm import blocks as b
from shiftmetrics.llm.word_hashes import WordHasher, Words, windows

WINDOW = 35
# Cells of the sketch per byte of text: about one window in 20 shares its cell by chance.
CELLS_PER_BYTE = 3


def _repeated(totals: np.ndarray) -> np.ndarray:
    return (totals > 1).astype(np.uint64)


def _kept(words: Words, removed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kept words of all texts, each followed by a space, and where each text's end."""
    starts, ends = words.starts[~removed], words.ends[~removed]
    edge = np.zeros(len(words.data) + 1, dtype=np.int8)
    edge[starts] += 1
    edge[ends] -= 1
    after = np.cumsum(ends - starts + 1)
    out = np.full(after[-1] if len(after) else 0, 32, dtype=np.uint8)
    letters = np.ones(len(out), dtype=bool)
    letters[after - 1] = False
    out[letters] = words.data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    kept = np.bincount(words.owners()[~removed], weights=ends - starts + 1, minlength=len(words.counts))
    return out, np.cumsum(kept).astype(np.int64)


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove the words of every window that also starts elsewhere in ``docs(doc_id, text)``.

    Returns ``doc_id, n_words, n_removed, kept_sha256, kept_text``; kept words are
    joined by single spaces. Windows lie within one document, and are judged on
    the input, so of repeated passages no copy stays. Texts of fewer words than a
    window, empty and null texts lose nothing. Each input row gives one row and
    counts as a document of its own. Windows are compared by 64-bit hashes.
    """
    stored = b.write_blocks(docs.select("doc_id", "text"))
    n_bytes = stored.agg(F.sum("n_bytes")).first()[0] or 0
    cell_bits = max(20, (CELLS_PER_BYTE * n_bytes).bit_length())
    bits = b.range_bits(n_bytes // 6)
    hasher = WordHasher()

    def cells(codes: np.ndarray) -> np.ndarray:
        return codes & ~np.uint64((1 << (64 - cell_bits)) - 1)

    def sketched(row: dict) -> b.Keys:
        codes, _ = windows(hasher(b.block_rows(row["rows"]).column("text")), window)
        return b.counted(cells(codes))

    def suspects(words: Words, row: dict) -> tuple[np.ndarray, np.ndarray]:
        """Second hash and first word of the windows whose cell occurs more than once."""
        codes, at = windows(words, window)
        distinct = np.unique(cells(codes))
        at_risk = b.told(row["cells"])[np.searchsorted(distinct, cells(codes))] > 0 if len(codes) else codes > 0
        return windows(words, window, seed=1)[0][at_risk], at[at_risk]

    def exact(row: dict) -> b.Keys:
        return b.counted(suspects(hasher(b.block_rows(row["rows"]).column("text")), row)[0])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in b.each_row(batch):
                rows = b.block_rows(row["rows"])
                words = hasher(rows.column("text"))
                codes, at = suspects(words, row)
                hit = at[b.told(row["windows"])[np.searchsorted(np.unique(codes), codes)] > 0] if len(codes) else at
                edge = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                np.add.at(edge, hit, 1)
                np.add.at(edge, hit + window, -1)
                removed = np.cumsum(edge[:-1]) > 0
                data, ends = _kept(words, removed)
                whole = data.tobytes()
                texts = [whole[s:max(s, e - 1)] for s, e in zip(np.concatenate([[0], ends[:-1]]), ends)]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array(words.counts, pa.int64()),
                    pa.array(np.bincount(words.owners()[removed], minlength=len(words.counts)), pa.int64()),
                    pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string()),
                    pa.array(texts, pa.binary()).cast(pa.string())],
                    names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept_text"])

    stored = b.with_answers(stored, b.answered(b.asked(stored, sketched, bits), _repeated), "cells")
    answers = b.answered(b.asked(stored, exact, bits, ("cells",)), _repeated)
    stored = b.with_answers(stored, answers, "windows")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return stored.select("rows", "cells", "windows").mapInArrow(
        remove, f"doc_id {id_type}, n_words bigint, n_removed bigint, kept_sha256 string, kept_text string")
