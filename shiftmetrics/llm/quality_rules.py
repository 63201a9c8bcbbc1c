"""Learned decision lists that tell low-quality documents from good ones.

Sequential covering: a rule is a conjunction of thresholds on document
statistics. Conditions are added while they raise the share of bad documents
among those covered (grow), then dropped from the end while held-out documents
are judged better without them (prune). Covered rows leave and the next rule is
learned from the rest. The result is an ordered list of readable rules, applied
as one Spark conditional expression.

Only counts per statistic and threshold reach the driver. All work on text is
done by built-in functions within one row, without a shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.staging import staged
from shiftmetrics.llm.text import indices, let, total, words

REPEAT_WINDOW = 8
# Texts of fewer words, or with more words in repeated windows, fail whatever the rules say.
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
# Labelled documents a list is learned from at most, chosen by a hash of their id.
SAMPLE_ROWS = 20_000
MAX_RULES = 8
MAX_CONDITIONS = 4
# Share of bad documents a rule needs among the held-out ones it covers.
MIN_PRECISION = 0.95
QUANTILES = 64

FEATURES = ("symbol_share", "upper_share", "digit_share", "mark_share", "dup_line_share",
            "repeat_share", "stutter_share", "mean_word_chars")


def _repeated_words(hashes: Column) -> Column:
    """Words, given by their hashes, inside any 8-word window that occurs twice or more."""
    def covered(codes: Column) -> Column:
        ranked = F.sort_array(F.transform(codes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ranked, lambda r: let(
            F.sort_array(F.transform(
                F.filter(r, lambda x, j: (F.get(r, j - 1)["h"] == x["h"]) | (F.get(r, j + 1)["h"] == x["h"])),
                lambda x: x["i"])),
            lambda at: total(F.transform(at, lambda x, j: F.least(
                F.lit(REPEAT_WINDOW), F.coalesce(F.get(at, j + 1) - x, F.lit(REPEAT_WINDOW)))))))

    codes = F.transform(indices(F.size(hashes) - (REPEAT_WINDOW - 1)),
                        lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(REPEAT_WINDOW)]))
    return let(codes, lambda c: F.when(F.size(F.array_distinct(c)) == F.size(c), F.lit(0).cast("long"))
               .otherwise(covered(c)))


def document_statistics(text: Column) -> Column:
    """Struct of counts and shares of one text.

    Null and empty texts have no words, counts of 0 and shares of 0. Words and
    windows are compared by 64-bit fingerprints within the text. A stutter is a
    word equal to the one before it.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def of_words(w: Column) -> Column:
        return let(F.transform(w, lambda x: F.xxhash64(x)), lambda h: F.struct(
            F.size(h).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.size(F.filter(h, lambda x, i: F.get(h, i - 1) == x)).cast("long").alias("n_stutters"),
            _repeated_words(h).alias("n_repeat_words")))

    def count(marks: Column, pattern: str) -> Column:
        return (F.length(marks) - F.length(F.regexp_replace(marks, pattern, ""))).cast("long")

    # One pass over the text leaves the few characters that are counted by kind.
    marks = let(F.regexp_replace(text, r"[^#*$%&|<>\p{Lu}0-9!?]+", ""), lambda m: F.struct(
        count(m, r"[#*$%&|<>]+").alias("n_symbols"), count(m, r"\p{Lu}+").alias("n_upper"),
        count(m, r"[0-9]+").alias("n_digits"), count(m, r"[!?]+").alias("n_marks")))
    line_counts = let(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    raw = F.struct(let(words(text), of_words).alias("w"), line_counts.alias("l"), marks.alias("m"))

    def shares(s: Column) -> Column:
        chars = F.greatest(s["w"]["word_chars"], F.lit(1))
        n = F.greatest(s["w"]["n_words"], F.lit(1))
        return F.struct(
            s["w"]["n_words"].alias("n_words"), s["w"]["word_chars"].alias("word_chars"),
            s["m"]["n_symbols"].alias("n_symbols"), s["l"]["n_dup_lines"].alias("n_dup_lines"),
            s["w"]["n_repeat_words"].alias("n_repeat_words"),
            (s["m"]["n_symbols"] / chars).alias("symbol_share"), (s["m"]["n_upper"] / chars).alias("upper_share"),
            (s["m"]["n_digits"] / chars).alias("digit_share"), (s["m"]["n_marks"] / chars).alias("mark_share"),
            (s["l"]["n_dup_lines"] / F.greatest(s["l"]["n_lines"], F.lit(1))).alias("dup_line_share"),
            (s["w"]["n_repeat_words"] / n).alias("repeat_share"),
            (s["w"]["n_stutters"] / n).alias("stutter_share"),
            (s["w"]["word_chars"] / n).alias("mean_word_chars"))

    return let(raw, shares)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self, stats: Column) -> Column:
        x = stats[self.feature]
        return x >= self.threshold if self.above else x < self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.above else '<'} {self.threshold:.6g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def column(self, stats: Column) -> Column:
        out = F.lit(True)
        for c in self.conditions:
            out = out & c.column(stats)
        return out

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def matched_rule(rules: list[Rule], stats: Column) -> Column:
    """Text of the first rule that rejects a document, null if none does."""
    out = F.lit(None).cast("string")
    for rule in reversed(rules):
        out = F.when(rule.column(stats), F.lit(str(rule))).otherwise(out)
    return out


def labelled_statistics(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Statistics and verdict (``bad``) of at most ``sample_rows`` labelled documents.

    A document labelled more than once is bad if any label says so. Null labels
    and labels of unknown documents are ignored.
    """
    picked = (labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg((F.min("quality") == 0).alias("bad"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    # The sample's size is bounded by sample_rows, so it always fits a broadcast.
    return (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select("doc_id", "bad", document_statistics(F.col("text")).alias("stats")))


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    return bad * (math.log2(bad / (bad + good)) - math.log2(bad_before / (bad_before + good_before)))


def learn_rules(labelled: DataFrame, max_rules: int = MAX_RULES, max_conditions: int = MAX_CONDITIONS,
                min_precision: float = MIN_PRECISION) -> list[Rule]:
    """Learn an ordered list of rejecting rules from ``labelled_statistics`` rows.

    Without rows, or with one verdict only, the list is empty. Ties between
    conditions go to the earlier statistic and the lower threshold.
    """
    labelled = staged(labelled, "labelled-statistics")
    points = [i / QUANTILES for i in range(QUANTILES + 1)]
    found = labelled.agg(*[F.percentile_approx(F.col("stats")[f], points, 10_000).alias(f)
                           for f in FEATURES]).first()
    cuts = {}
    for f in FEATURES:
        values = sorted(set(found[f] or []))
        cuts[f] = [(a + b) / 2 for a, b in zip(values, values[1:])]

    # A row keeps, for each statistic, how many thresholds it reaches.
    def level(f: str) -> Column:
        at = F.array(*[F.lit(float(t)) for t in cuts[f]]) if cuts[f] else F.array().cast("array<double>")
        return F.size(F.filter(at, lambda t: t <= F.col("stats")[f]))

    rows = staged(labelled.select((F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(3)) == 0).alias("held"),
                                  "bad", *[level(f).alias(f) for f in FEATURES]).coalesce(1), "rule-levels")

    def holds(conditions: list[tuple[str, bool, int]]) -> Column:
        out = F.lit(True)
        for f, above, at in conditions:
            out = out & ((F.col(f) > at) if above else (F.col(f) <= at))
        return out

    rules: list[list[tuple[str, bool, int]]] = []
    left = F.lit(True)
    for _ in range(max_rules):
        conditions: list[tuple[str, bool, int]] = []
        while len(conditions) < max_conditions:
            pairs = F.explode(F.array(*[F.struct(F.lit(i).alias("f"), F.col(f).alias("level"))
                                        for i, f in enumerate(FEATURES)]))
            counts = (rows.where(~F.col("held") & left & holds(conditions)).select("bad", pairs.alias("x"))
                      .groupBy("x.f", "x.level").agg(F.count_if("bad").alias("bad"),
                                                     F.count_if(~F.col("bad")).alias("good")).collect())
            table = {(r["f"], r["level"]): (r["bad"], r["good"]) for r in counts}
            bad_all = sum(b for (f, _), (b, _g) in table.items() if f == 0)
            good_all = sum(g for (f, _), (_b, g) in table.items() if f == 0)
            if not bad_all or not good_all:
                break
            best = (0.0, None)
            for i, f in enumerate(FEATURES):
                bad = good = 0
                for at in range(len(cuts[f])):
                    b, g = table.get((i, at), (0, 0))
                    bad, good = bad + b, good + g
                    for above, p, n in ((False, bad, good), (True, bad_all - bad, good_all - good)):
                        if p and _gain(p, n, bad_all, good_all) > best[0] + 1e-9:
                            best = (_gain(p, n, bad_all, good_all), (f, above, at))
            if best[1] is None:
                break
            conditions.append(best[1])
        if not conditions:
            break
        held = rows.where(F.col("held") & left).agg(*[
            F.count_if(holds(conditions[:k]) & (F.col("bad") == verdict)).alias(f"{k}_{verdict}")
            for k in range(1, len(conditions) + 1) for verdict in (True, False)]).first()
        scores = []
        for k in range(1, len(conditions) + 1):
            p, n = held[f"{k}_True"], held[f"{k}_False"]
            scores.append(((p - n) / (p + n) if p + n else -1.0, -k, p / (p + n) if p + n else 0.0))
        _, minus_k, precision = max(scores)
        if precision < min_precision:
            break
        conditions = conditions[:-minus_k]
        rules.append(conditions)
        left = left & ~holds(conditions)
    # Of several conditions on one side of a statistic, the last is the strictest.
    strictest = [{(f, above): at for f, above, at in r} for r in rules]
    return [Rule(tuple(Condition(f, above, cuts[f][at]) for (f, above), at in r.items())) for r in strictest]


def _failed(stats: Column) -> Column:
    return ((stats["n_words"] < MIN_WORDS)
            | (100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]))


def judged(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Every document with its counts and verdict.

    ``base_failed`` marks texts that are too short or mostly repeat themselves;
    others are kept unless a learned ``rule`` matches. Null and empty texts fail.
    Each input row gives one row, also when ids repeat.
    """
    rows = docs.select("doc_id", document_statistics(F.col("text")).alias("stats"))
    stats = F.col("stats")
    return (rows.select("doc_id", "stats", _failed(stats).alias("base_failed"), matched_rule(rules, stats).alias("rule"))
            .select("doc_id", *[F.col("stats")[c].alias(c) for c in (
                "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
                "base_failed", (~F.col("base_failed") & F.col("rule").isNull()).alias("kept"), "rule"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, columns unchanged, by rules learned from ``labels(doc_id, quality)``."""
    rules = learn_rules(labelled_statistics(docs, labels))
    return docs.where(let(document_statistics(F.col("text")),
                          lambda s: ~_failed(s) & matched_rule(rules, s).isNull()))
