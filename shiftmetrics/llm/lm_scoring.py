"""Score texts with a byte-level model that predicts by partial matching (PPM).

The model is a trie of byte contexts with the counts of the bytes that followed
them. A byte is predicted from the longest context seen in training. If it never
followed that context, the model pays for an escape to the next shorter one,
for which every kind of byte seen gives up half a count. There, bytes already
ruled out are excluded, down to an even guess among bytes never seen. The code
length of a text is the sum over its bytes.

The trie grows with the corpus and no single process ever holds it. It is cut by
the two bytes before the predicted one: all longer contexts that end in those two
are in the same part, and the shorter contexts, of which there are at most 65,792,
go to every part. Each part predicts the bytes that the documents ask for, and
every block of documents is told only about its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm import blocks as b
from shiftmetrics.llm.staging import staged
from shiftmetrics.llm.word_hashes import WordHasher, Words

# Bytes of context, 2 to 7.
ORDER = 5
# Orders below this one are few enough to be in every part of the trie.
SHARED_ORDERS = 2
# Runs of bytes that a part of the trie predicts on average.
PART_RUNS = 500_000
MIN_PARTS = 32
# Stands before the first and after the last byte of a text; never part of a word.
END = 10
END_TOKEN = np.uint64(0xA0761D6478BD642F)
_SPREAD = 0x9E3779B1


class Level(NamedTuple):
    """Entries of one order: context and byte with count; contexts with their free mass.

    ``total`` and ``kinds`` count all bytes after a context; ``less_total`` and
    ``less_kinds`` are what an escape from it excludes in the next shorter one.
    """

    entries: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    less_total: np.ndarray
    less_kinds: np.ndarray


def _find(keys: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(keys):
        return np.zeros(len(asked), np.int64), np.zeros(len(asked), bool)
    at = np.minimum(np.searchsorted(keys, asked), len(keys) - 1)
    return at, keys[at] == asked


def trie_levels(grams: np.ndarray, counts: np.ndarray, order: int, shorter: tuple[Level, ...] = ()) -> tuple[Level, ...]:
    """Levels up to ``order`` from runs of ``order`` context bytes and one more; ``shorter`` ones are known already."""
    levels = list(shorter)
    for k in range(len(levels), order + 1):
        entries, n = b.counted(grams & np.uint64((1 << (8 * (k + 1))) - 1), counts)
        contexts, kinds = np.unique(entries >> np.uint64(8), return_counts=True)
        owner = np.searchsorted(contexts, entries >> np.uint64(8))
        total = np.bincount(owner, weights=n, minlength=len(contexts))
        less = np.zeros(len(contexts))
        if k:
            at, _ = _find(levels[-1].entries, entries & np.uint64((1 << (8 * k)) - 1))
            less = np.bincount(owner, weights=levels[-1].counts[at], minlength=len(contexts)) if len(entries) else less
        levels.append(Level(entries, n, contexts, total, kinds, less, kinds if k else kinds * 0))
    return tuple(levels)


class ByteTrie:
    """A PPM model, or the part of one that holds all contexts with the same last bytes."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int = ORDER, shorter: tuple[Level, ...] = ()):
        self.order, self.levels = order, trie_levels(grams, counts, order, shorter)

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """Log probability of each last byte given the bytes before it, from the longest context down."""
        out = np.zeros(len(grams))
        left = np.arange(len(grams))
        less_total, less_kinds = np.zeros(len(grams)), np.zeros(len(grams))
        for k in range(self.order, -1, -1):
            level = self.levels[k]
            asked = grams[left] & np.uint64((1 << (8 * (k + 1))) - 1)
            context, known = _find(level.contexts, asked >> np.uint64(8))
            entry, seen = _find(level.entries, asked)
            total = np.where(known, level.total[context] if len(level.contexts) else 0, 0) - less_total[left]
            kinds = np.where(known, level.kinds[context] if len(level.contexts) else 0, 0) - less_kinds[left]
            if seen.any():
                out[left[seen]] += np.log10((level.counts[entry[seen]] - 0.5) / total[seen])
            # Where every byte of a context is excluded, the escape is certain.
            paid = ~seen & known & (kinds > 0)
            out[left[paid]] += np.log10(0.5 * kinds[paid] / total[paid])
            go = ~seen & known
            less_total[left[go]] = level.less_total[context[go]]
            less_kinds[left[go]] = level.less_kinds[context[go]]
            left = left[~seen]
        unseen = 256 - (self.levels[0].kinds[0] if len(self.levels[0].contexts) else 0)
        out[left] -= np.log10(max(1, unseen))
        return out


def text_grams(words: Words, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``order`` bytes before it, and the number of bytes of each text.

    A text is its words joined by single spaces, closed by the end mark; before it
    stand end marks.
    """
    n = len(words.counts)
    lengths = words.ends - words.starts
    # Each word is followed by a space, the last one by the end mark; texts without words are one end mark.
    sizes = np.bincount(words.owners(), weights=lengths + 1, minlength=n).astype(np.int64)
    sizes = np.maximum(sizes, 1)
    text_ends = np.cumsum(sizes)
    before = np.repeat(np.cumsum(words.counts == 0), words.counts) if len(lengths) else np.zeros(0, np.int64)
    out = np.full(int(text_ends[-1]) if n else 0, 32, dtype=np.uint8)
    letters = np.ones(len(out), dtype=bool)
    letters[np.cumsum(lengths + 1) - 1 + before] = False
    letters[text_ends - 1] = False
    edge = np.zeros(len(words.data) + 1, dtype=np.int8)
    edge[words.starts] += 1
    edge[words.ends] -= 1
    out[letters] = words.data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    out[text_ends - 1] = END
    grams = out.astype(np.uint64)
    place = np.arange(len(out)) - np.repeat(text_ends - sizes, sizes)
    for k in range(1, order + 1):
        shifted = np.full(len(out), END, dtype=np.uint64)
        shifted[k:] = out[:-k] if k < len(out) else shifted[k:]
        shifted[place < k] = END
        grams |= shifted << np.uint64(8 * k)
    return grams, sizes


def _trained(rows: pa.RecordBatch) -> np.ndarray:
    return rows.column("train").to_numpy(zero_copy_only=False)


def run_keys(grams: np.ndarray, order: int) -> np.ndarray:
    """Runs as keys spread over the upper bits by all but their last two bytes.

    Runs that share their first bytes stay neighbours, which keeps the steps
    between a block's keys small.
    """
    width = 8 * (order - 1)
    spread = (grams >> np.uint64(16)) * np.uint64(_SPREAD) & np.uint64((1 << width) - 1)
    return (spread << np.uint64(16) | grams & np.uint64(0xFFFF)) << np.uint64(48 - width)


def key_runs(keys: np.ndarray, order: int) -> np.ndarray:
    """The runs behind ``run_keys``."""
    width = 8 * (order - 1)
    keys = keys >> np.uint64(48 - width)
    first = (keys >> np.uint64(16)) * np.uint64(pow(_SPREAD, -1, 1 << 64)) & np.uint64((1 << width) - 1)
    return first << np.uint64(16) | keys & np.uint64(0xFFFF)


def _asked_runs(words: Words, order: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of bytes as spread keys in order, where each byte's run is among them, and bytes per text."""
    grams, sizes = text_grams(words, order)
    codes, kinds = pd.factorize(grams)
    keys = run_keys(kinds, order)
    by_key = np.argsort(keys)
    rank = np.empty_like(by_key)
    rank[by_key] = np.arange(len(by_key))
    return keys[by_key], rank[codes], sizes


def predicted(asks: DataFrame, order: int, bits: int) -> DataFrame:
    """Log probability of every run of bytes in ``asks`` (see ``blocks.asked``), whose counts are those in training.

    Returns ``range, key, value``, one row per run.
    """
    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        keys, totals, _ = b.range_totals(group)
        return pd.DataFrame({"gram": key_runs(keys, order).view(np.int64), "n": totals.astype(np.int64)})

    runs = staged(asks.groupBy("range").applyInPandas(add_up, "gram bigint, n bigint"), "byte-runs")
    # At most 256 bytes after each of 256.
    short = runs.where("n > 0").groupBy(F.col("gram").bitwiseAND((1 << (8 * SHARED_ORDERS)) - 1).alias("gram")).agg(F.sum("n").alias("n")).toArrow()
    shorter = runs.sparkSession.sparkContext.broadcast(
        trie_levels(short["gram"].to_numpy().view(np.uint64), short["n"].to_numpy(), SHARED_ORDERS - 1))

    def predict(group: pd.DataFrame) -> pd.DataFrame:
        grams, n = group["gram"].to_numpy().view(np.uint64), group["n"].to_numpy()
        part = ByteTrie(grams[n > 0], n[n > 0], order, shorter.value)
        keys = run_keys(grams, order)
        return pd.DataFrame({"range": (keys >> np.uint64(64 - bits)).astype(np.int64), "key": keys.view(np.int64),
                             "value": part.log10(grams).astype(np.float32)})

    parts = max(MIN_PARTS, runs.count() // PART_RUNS)
    last_bytes = F.shiftrightunsigned("gram", 8).bitwiseAND((1 << (8 * SHARED_ORDERS)) - 1)
    return (runs.groupBy(F.pmod(F.hash(last_bytes), F.lit(parts)).alias("part"))
            .applyInPandas(predict, "range bigint, key bigint, value float"))


def byte_scores(stored: DataFrame, order: int, bits: int) -> DataFrame:
    """Tell each text block (see ``blocks.write_blocks``) the log probabilities of its runs: ``block, range, answer``."""
    hasher = WordHasher(lower=True)

    def runs(row: dict) -> b.Keys:
        rows = b.block_rows(row["rows"])
        keys, place, sizes = _asked_runs(hasher(rows.column("text")), order)
        used = np.repeat(_trained(rows), sizes)
        return keys, np.bincount(place[used], minlength=len(keys))

    def tell(asks: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        keys = values["key"].to_numpy().view(np.uint64)
        by_key = np.argsort(keys)
        keys, found = keys[by_key], values["value"].to_numpy()[by_key].view(np.uint32)
        answers = [b.pack(found[np.searchsorted(keys, np.cumsum(b.unpack(k), dtype=np.uint64))]) for k in asks["keys"]]
        return pd.DataFrame({"range": asks["range"], "block": asks["block"], "answer": answers})

    asks = staged(b.asked(stored, runs, bits), "byte-asks")
    return staged(asks.select("range", "block", "keys").groupBy("range").cogroup(predicted(asks, order, bits).groupBy("range"))
                  .applyInPandas(tell, "range bigint, block bigint, answer binary"), "byte-answers")


def scored(docs: DataFrame, train: Column, order: int = ORDER) -> DataFrame:
    """Log10 probability of every text of ``docs(doc_id, text)``, learning from rows where ``train`` holds.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. Tokens
    are the words, A-Z lower-cased, and one end per text. ``base_score`` comes
    from single-token counts with one added to each, ``score`` from the trie over
    the bytes of the same tokens. Null and empty texts are just an end. Without
    training rows nothing is known and all bytes are equally likely. Each input
    row gives one row. Words are told apart by 64-bit hashes.
    """
    stored = b.write_blocks(docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train")))
    hasher = WordHasher(lower=True)

    def tokens(words: Words, rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Distinct tokens of a block, the end included, and their training counts."""
        used = _trained(rows)
        return b.counted(np.append(words.hashes, END_TOKEN),
                         np.append(np.repeat(used, words.counts), used.sum()).astype(np.int64))

    def counts(row: dict) -> b.Keys:
        rows = b.block_rows(row["rows"])
        return tokens(hasher(rows.column("text")), rows)

    n_bytes = stored.agg(F.sum("n_bytes")).first()[0] or 0
    bits = b.range_bits(n_bytes // 20)
    answers = b.answered(b.asked(stored, counts, bits), lambda totals: totals)
    known = answers.agg(F.sum("n_keys"), F.sum("n_total")).first()
    n_kinds, n_total = known[0] or 0, known[1] or 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in b.each_row(batch):
                rows = b.block_rows(row["rows"])
                words = hasher(rows.column("text"))
                distinct, _ = tokens(words, rows)
                totals = b.told(row["totals"])
                seen = totals[np.searchsorted(distinct, words.hashes)]
                end = int(totals[np.searchsorted(distinct, END_TOKEN)])
                n, owner = len(words.counts), words.owners()
                base = np.bincount(owner, weights=np.log10(seen + 1.0), minlength=n) + np.log10(end + 1.0)
                _, place, sizes = _asked_runs(words, order)
                values = b.told(row["runs"]).astype(np.uint32).view(np.float32).astype(np.float64)
                model = np.add.reduceat(values[place], np.cumsum(sizes) - sizes)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array(words.counts + 1, pa.int64()),
                    pa.array(np.bincount(owner[seen > 0], minlength=n) + int(end > 0), pa.int64()),
                    pa.array(np.full(n, n_total), pa.int64()),
                    pa.array(base - (words.counts + 1) * np.log10(n_total + n_kinds + 1.0)), pa.array(model)],
                    names=["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    told = b.with_answers(b.with_answers(stored, answers, "totals"), byte_scores(stored, order, bits), "runs")
    return told.select("rows", "totals", "runs").mapInArrow(
        score, f"doc_id {id_type}, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
