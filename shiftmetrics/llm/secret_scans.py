"""Find credentials in text with a trigram index in front of the patterns.

Each pattern yields a Boolean query over the three-letter sequences that every
match must contain. An inverted index of just those trigrams, one posting per
trigram and document, is intersected per document, and a pattern runs only on
texts whose postings satisfy its query. Patterns without mandatory trigrams run
on every text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from re import _constants as ops
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftmetrics.llm.staging import staged
from shiftmetrics.llm.text import let, running_sum

MASK = "[redacted]"
# Literal alternatives a query spells out at most before it asks for less.
MAX_LITERALS = 64
# Candidates broadcast at most, an id and the names of a few kinds each (about 100 bytes).
MAX_BROADCAST_CANDIDATES = 1_000_000


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: a pattern, and the least length of one of its groups (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


BASE_RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # Runs are matched whole, so asking for 24 at once finds the same ones as dropping shorter runs.
    SecretRule("hex", r"[0-9a-f]{24,}", 0, 24),
)
# Public formats of keys and tokens that the general kinds miss.
FORMAT_RULES = (
    # Headers of encrypted keys hold hyphens; only the next line of five ends a key.
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?!-----)[\s\S])*+-----END [A-Z ]*PRIVATE KEY-----"),
    SecretRule("repo_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + FORMAT_RULES

Query = list[set[frozenset[str]]]


def _spelled(item: tuple) -> set[str] | None:
    """Every string one pattern element can match, or None if there are too many."""
    op, arg = item
    if op is ops.LITERAL:
        return {chr(arg).lower()}
    if op is ops.IN and all(o is ops.LITERAL for o, _ in arg) and len(arg) <= MAX_LITERALS:
        return {chr(c).lower() for _, c in arg}
    if op is ops.SUBPATTERN:
        return _spelled_all(arg[-1])
    if op is ops.BRANCH:
        parts = [_spelled_all(x) for x in arg[1]]
        return None if None in parts else set().union(*parts)
    if op is ops.MAX_REPEAT and arg[1] is not ops.MAXREPEAT and arg[1] <= 4:
        one = _spelled_all(arg[2])
        if one is not None and len(one) ** arg[1] <= MAX_LITERALS:
            out, now = set(), {""}
            for n in range(arg[1] + 1):
                out |= now if n >= arg[0] else set()
                now = {a + b for a in now for b in one}
            return out
    return None


def _spelled_all(items) -> set[str] | None:
    out = {""}
    for item in items:
        more = _spelled(item)
        if more is None or len(out) * len(more) > MAX_LITERALS:
            return None
        out = {a + b for a in out for b in more}
    return out


def trigram_query(pattern: str) -> Query:
    """What the lower-cased text of any match must contain.

    All clauses must hold; a clause holds if the text has every trigram of one of
    its sets. An empty query says nothing, so the pattern has to scan everything.
    """
    query: Query = []

    def close(run: set[str]) -> None:
        if all(len(s) >= 3 for s in run):
            query.append({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in run})

    def walk(items) -> None:
        run = {""}
        for op, arg in items:
            more = _spelled((op, arg))
            if more is not None and len(run) * len(more) <= MAX_LITERALS:
                run = {a + b for a in run for b in more}
                continue
            close(run)
            run = more or {""}
            if more is None and op is ops.SUBPATTERN:
                walk(arg[-1])
            elif more is None and op is ops.MAX_REPEAT and arg[0] > 0:
                walk(arg[2])
        close(run)

    walk(_parser.parse(pattern))
    return query


def trigram_postings(docs: DataFrame, trigrams: set[str]) -> DataFrame:
    """Inverted index ``(trigram, doc_id)`` of the given trigrams over lower-cased texts."""
    by_first = defaultdict(list)
    for t in sorted(trigrams):
        by_first[t[0]].append(re.escape(t[1:]))
    found = "|".join(f"{re.escape(c)}(?:{'|'.join(rest)})" for c, rest in sorted(by_first.items()))
    return docs.select("doc_id", F.explode(F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(f"(?=({found}))"), F.lit(1)))).alias("trigram"))


def candidates(postings: DataFrame, queries: dict[str, Query]) -> DataFrame:
    """Intersect postings: for each document the kinds whose query it satisfies."""
    def holds(query: Query) -> Column:
        out = F.lit(True)
        for clause in query:
            some = F.lit(False)
            for need in sorted(clause, key=sorted):
                every = F.lit(True)
                for t in sorted(need):
                    every = every & F.array_contains("trigrams", t)
                some = some | every
            out = out & some
        return out

    kinds = F.array_compact(F.array(*[F.when(holds(q), F.lit(kind)) for kind, q in queries.items()]))
    return (postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
            .select("doc_id", kinds.alias("kinds")).where(F.size("kinds") > 0))


def _found(text: Column, rule: SecretRule, order: int) -> Column:
    """Leftmost, non-overlapping matches of one rule as ``(start, kind order, end)`` in characters."""
    pattern = F.lit(rule.pattern)
    parts = F.struct(F.split(text, rule.pattern).alias("gaps"),
                     F.regexp_extract_all(text, pattern, F.lit(0)).alias("hits"),
                     F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("values"))

    def placed(p: Column) -> Column:
        steps = F.transform(p["hits"], lambda h, i: (F.length(F.get(p["gaps"], i))
                            + F.when(i > 0, F.length(F.get(p["hits"], i - 1))).otherwise(0)).cast("long"))
        return let(running_sum(steps), lambda at: F.filter(
            F.transform(p["hits"], lambda h, i: F.struct(
                F.get(at, i).alias("start"), F.lit(order).alias("order"), (F.get(at, i) + F.length(h)).alias("end"),
                F.length(F.get(p["values"], i)).alias("chars"))),
            lambda s: s["chars"] >= rule.min_chars))

    return let(parts, placed)


def _with_spans(docs: DataFrame, rules: tuple[SecretRule, ...], max_broadcast: int = MAX_BROADCAST_CANDIDATES) -> DataFrame:
    """``docs`` (with ``doc_id`` and ``text``) and a column ``_spans`` of all secrets, by start and rule.

    Few texts are candidates, so their ids go to the texts. Only beyond ``max_broadcast`` are texts shuffled.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    asked = {k: q for k, q in queries.items() if q}
    wanted = {t for q in asked.values() for clause in q for need in clause for t in need}
    none = F.array().cast("array<struct<start:bigint,order:int,end:bigint,chars:int>>")
    text = F.coalesce("text", F.lit(""))
    if asked:
        picked = staged(candidates(trigram_postings(docs, wanted), asked).select(
            F.col("doc_id").alias("_candidate"), F.col("kinds").alias("_kinds")), "secret-candidates")
        if picked.count() <= max_broadcast:
            picked = F.broadcast(picked)
        docs = docs.join(picked, docs["doc_id"].eqNullSafe(F.col("_candidate")), "left").drop("_candidate")
    else:
        docs = docs.withColumn("_kinds", F.array().cast("array<string>"))
    spans = [_found(text, r, i) if r.kind not in asked else
             F.when(F.array_contains("_kinds", r.kind), _found(text, r, i)).otherwise(none)
             for i, r in enumerate(rules)]
    return docs.withColumn("_spans", F.sort_array(F.concat(*[F.coalesce(s, none) for s in spans]))).drop("_kinds")


def _listed(spans: Column, rules: tuple[SecretRule, ...]) -> Column:
    kinds = F.array(*[F.lit(r.kind) for r in rules])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kinds, s["order"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count_of(order: int) -> Column:
    return F.size(F.filter("_spans", lambda s: s["order"] == order)).cast("long")


def secret_spans(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, n_base: int = len(BASE_RULES)) -> DataFrame:
    """Secrets per document: a count ``n_<kind>`` for each base rule and all spans.

    ``spans`` lists ``kind:start:end`` in characters, end exclusive, by start and
    then rule order; ``base_sha256`` digests the part found by the first
    ``n_base`` rules. Null and empty texts hold none. Each input row gives one row,
    also when ids repeat or are null.
    """
    rows = _with_spans(docs.select("doc_id", "text"), rules)
    base = F.filter("_spans", lambda s: s["order"] < n_base)
    return rows.select(
        "doc_id", *[_count_of(i).alias(f"n_{r.kind}") for i, r in enumerate(rules[:n_base])],
        F.sha2(_listed(base, rules), 256).alias("base_sha256"), _listed(F.col("_spans"), rules).alias("spans"))


def masked(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES, mask: str = MASK) -> DataFrame:
    """The documents with every secret replaced by ``mask``; rows and columns stay.

    Overlapping secrets become one mask. An ``n_chars`` column follows the text. Texts without secrets are untouched.
    """
    rows = _with_spans(docs, rules)
    start = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end")))

    def merged(done: Column, s: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        return F.when(s["start"] < last["end"], F.concat(
            F.slice(done, F.lit(1), F.size(done) - 1),
            F.array(F.struct(last["start"], F.greatest(last["end"], s["end"]).alias("end"))))).otherwise(
            F.array_append(done, F.struct(s["start"], s["end"])))

    def cut(runs: Column) -> Column:
        return F.array_join(F.transform(runs, lambda r, i: F.substring(
            F.col("text"), (r["end"] + 1).cast("int"),
            (F.coalesce(F.get(runs, i + 1)["start"], F.length("text").cast("long")) - r["end"]).cast("int"))), mask)

    clean = F.when(F.size("_spans") > 0, let(F.aggregate("_spans", start, merged), cut)).otherwise(F.col("text"))
    rows = rows.withColumn("text", clean)
    if "n_chars" in docs.columns:
        rows = rows.withColumn("n_chars", F.when(F.size("_spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
                               .cast(docs.schema["n_chars"].dataType))
    return rows.select(*docs.columns)
