"""Find and remove benchmark passages in training documents.

Benchmark items are cut into windows of consecutive normalised words. The
distinct windows form a hash set. Every window of every document is tested
against its bits, the few that pass are joined to the windows themselves, and
hits are verified word by word. Documents are read once and only hits are
shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.text import indices, let, lower_ascii

WINDOW = 10
# Words from which a whole short item found in a document is evidence and no common phrase.
MIN_EVIDENCE = 8
# Benchmark windows broadcast at most (about 200 bytes each); beyond, the join shuffles.
MAX_BROADCAST_WINDOWS = 1_000_000
# 64-bit words of the bit set that sifts document windows before the join, at most (512 KB).
MAX_BITSET_WORDS = 1 << 16
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def item_words(text: Column) -> Column:
    """Lower-cased words of digits, letters and anything beyond ASCII. Null has none."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), BREAKS), "")


def _windows(words: Column, hashes: Column, lengths: list[int], bits: Column) -> Column:
    """Position, length, hash and words of the windows whose bit is set."""
    def of(size: int) -> Column:
        codes = F.transform(indices(F.size(hashes) - (size - 1)),
                            lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))
        each = F.transform(codes, lambda h, i: F.when(
            F.call_function("shiftrightunsigned", F.get(bits, _cell(h, F.size(bits))), h.bitwiseAND(F.lit(63)).cast("int"))
            .bitwiseAND(F.lit(1)) == 1, F.struct(i.alias("at"), F.lit(size).alias("size"), h.alias("hash"),
                                                                  F.slice(words, i + 1, size).alias("found"))))
        return F.array_compact(each)

    return F.concat(*[of(n) for n in lengths])


def _cell(code: Column, cells: Column) -> Column:
    return F.pmod(F.shiftright(code, 6), cells).cast("int")


def _bitset(grams: DataFrame, n: int) -> Column:
    """A bit set of the windows' hashes as a constant array: no false negatives."""
    cells = min(MAX_BITSET_WORDS, max(64, n))
    bit = F.expr("shiftleft(1L, cast(hash & 63 as int))")
    rows = grams.groupBy(_cell(F.col("hash"), F.lit(cells)).alias("cell")).agg(F.bit_or(bit).alias("bits")).collect()
    filled = {r["cell"]: r["bits"] for r in rows}
    return F.split(F.lit(",".join(str(filled.get(i, 0)) for i in range(cells))), ",").cast("array<bigint>")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of the items with the ids of the items that hold them.

    An item with fewer words than a window is one window itself; one without
    words (null, empty, only punctuation) has none.
    """
    cut = benchmark.select(F.col("item_id").cast("string").alias("item_id"), item_words(F.col("text")).alias("w"))
    size = F.least(F.size("w"), F.lit(window))
    each = cut.where(F.size("w") > 0).select(
        "item_id", F.explode(F.transform(indices(F.size("w") - size + 1),
                                         lambda i: F.slice("w", i + 1, size))).alias("gram"))
    return (each.groupBy("gram").agg(F.collect_set("item_id").alias("items"))
            .select(F.size("gram").alias("size"),
                    let(F.transform("gram", lambda w: F.xxhash64(w)), lambda h: F.coalesce(*[
                        F.when(F.size("gram") == n, F.xxhash64(*[F.get(h, F.lit(k)) for k in range(n)]))
                        for n in range(window, 0, -1)])).alias("hash"), "gram", "items"))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                  max_broadcast_windows: int = MAX_BROADCAST_WINDOWS) -> DataFrame:
    """Per document: words, words inside benchmark windows, and the items found.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated,
    spans`` with ``spans`` the word ranges ``(start, end)`` of the hits. Each
    input row gives one row, also when ids repeat; null texts have no words. An
    empty benchmark contaminates nothing.
    """
    grams = benchmark_windows(benchmark, window)
    sizes = {r["size"]: r["count"] for r in grams.groupBy("size").count().collect()}
    bits = _bitset(grams, sum(sizes.values()))
    if sum(sizes.values()) <= max_broadcast_windows:
        grams = F.broadcast(grams)
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                       item_words(F.col("text")).alias("words")).withColumn("n_words", F.size("words"))
    # One row of size 0 stands for the document itself, so that none gets lost in the join.
    self_row = F.array(F.struct(F.lit(-1).alias("at"), F.lit(0).alias("size"), F.lit(0).cast("long").alias("hash"),
                                F.array().cast("array<string>").alias("found")))
    windows = let(F.transform("words", lambda w: F.xxhash64(w)),
                  lambda h: F.concat(self_row, _windows(F.col("words"), h, sorted(sizes), bits))) if sizes else self_row
    each = rows.select("row", "doc_id", "n_words", F.explode(windows).alias("x")).select("row", "doc_id", "n_words", "x.*")
    hits = (each.join(grams, ["size", "hash"], "left")
            .where((F.col("size") == 0) | (F.col("found") == F.col("gram")))
            .select("row", "doc_id", "n_words",
                    F.when(F.col("size") > 0, F.struct("at", (F.col("at") + F.col("size")).alias("to"))).alias("span"),
                    "items"))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("to"))
    covered = F.aggregate("spans", start, lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0), x["to"] - F.greatest(s["to"], x["at"]))).alias("n"),
        F.greatest(s["to"], x["to"]).alias("to")), lambda s: s["n"])
    return (hits.groupBy("row", "doc_id").agg(
                F.max("n_words").cast("long").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"),
                F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
            .select("doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.size("spans") > 0).alias("contaminated"), "spans"))


def decontaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 1) -> DataFrame:
    """The documents without those that hold a benchmark passage, columns unchanged.

    Rows that share an id, or have none, are judged each by its own text. Items of
    fewer than ``min_words`` words remove nothing: an answer such as "Yes." stands
    in many clean documents.
    """
    benchmark = benchmark.where(F.size(item_words(F.col("text"))) >= min_words)
    key = F.struct("doc_id", F.xxhash64("text").alias("text"))
    bad = (contamination(docs.select(key.alias("doc_id"), "text"), benchmark).where("contaminated")
           .select(F.col("doc_id").alias("_contaminated")).distinct())
    return docs.join(bad, key.eqNullSafe(F.col("_contaminated")), "left_anti").select(*docs.columns)
