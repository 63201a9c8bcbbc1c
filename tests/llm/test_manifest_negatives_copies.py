"""Merkle manifests, hard negatives and exact copies against plain Python on small made-up rows."""

import hashlib
import math
import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from shiftmetrics.llm import exact_dedup, hard_negatives, merkle_manifest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, node string, branch string, rank int"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: a branch of over 512 leaves, small ones, nulls, copies and columns with clashing names."""
    rng = random.Random(5)
    out = [(i, rng.choice(["Ab c", "ab\tc", " Abc\n", "é", "", None, f"own {i}"]), rng.choice([None, "en", "de", "zz"]) if i % 3 == 0 else "en",
            None if i % 5 == 0 else "web", i % 4 or None, "clash", "clash", 1) for i in range(900)]
    out += [(900, "x" * 200_000, "fr", "web", 1, None, None, None), (901, "x" * 100_000 + " " + "x" * 100_000, "en", "", 0, None, None, None)]
    return out


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def folded_up(nodes):
    while len(nodes) > 1:
        nodes = [sha("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0]


def plain_manifest(rows):
    branches = {}
    for row in sorted(rows, key=lambda r: r[0]):
        branches.setdefault(row[2], []).append(leaf(row))
    tops = {name: folded_up(nodes) for name, nodes in branches.items()}
    return tops, folded_up([tops[name] for name in sorted(tops, key=lambda n: (n is not None, n))])


def test_manifest_and_audit(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    tops, root = plain_manifest(rows)
    got = merkle_manifest.manifest(docs).collect()
    assert {r.lang: r.subroot for r in got} == tops and {r.root for r in got} == {root}
    assert sum(r.documents for r in got) == len(rows)

    changed, gone = {3, 500, 900}, {7, 8}
    copy = [(*r[:1], "changed", *r[2:]) if r[0] in changed else r for r in rows if r[0] not in gone] + [(5000, "new", *rows[0][2:])]
    audit = {r.doc_id: r for r in merkle_manifest.audited(docs, spark.createDataFrame(copy, DOCS)).collect()}
    assert len(audit) == len(rows)
    for row in rows:
        found = audit[row[0]]
        assert (found.leaf, found.subroot, found.root) == (leaf(row), tops[row[2]], root)
        assert found.verified == (row[0] not in changed | gone) == (found.folded_root == root)
        assert (found.folded_root is None) == (row[0] in gone)
        node = leaf(row)
        for level in found.proof:
            assert len(level.left + level.right) % 64 == 0 and len(level.left + level.right) <= 7 * 64
            node = sha(level.left + node + level.right)
        assert node == root


def test_manifest_of_repeated_single_and_no_rows(spark, rows):
    same = [(None, "a", None, None, None, None, None, None)] * 20 + [(1, "a", "en", None, None, None, None, None)] * 2
    docs = spark.createDataFrame(same, DOCS)
    assert merkle_manifest.audited(docs, docs).where("verified").count() == 22
    assert merkle_manifest.audited(docs.limit(0), docs).count() == 0 == merkle_manifest.manifest(docs.limit(0)).count()
    one = spark.createDataFrame(rows[:1], DOCS)
    found = merkle_manifest.audited(one, one).first()
    assert found.root == found.leaf == leaf(rows[0]) and found.proof == []


def plain_groups(rows):
    groups, out = {}, {}
    for row in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", row[1] or ""), []).append(row)
    for body, members in groups.items():
        keep = min(members, key=lambda r: (-len(r[1] or ""), r[0]))[0]
        out |= {r[0]: (keep, len(members), r[0] == keep, sha(body)) for r in members}
    return out


@pytest.mark.parametrize("digits,broadcast", [(64, 0), (1, 1000)])
def test_exact_copies_are_found_across_loads(spark, rows, digits, broadcast):
    """With one digit of the digest, many different texts meet and only their full comparison tells them apart."""
    path, state = tempfile.mkdtemp(prefix="landing-") + "/docs", tempfile.mkdtemp(prefix="state-")
    for last in (400, len(rows)):
        spark.createDataFrame(rows[0 if last == 400 else 400:last], DOCS).repartition(3).write.mode("append").parquet(path)
        got = {r.doc_id: tuple(r)[1:] for r in exact_dedup.exact_duplicates(
            spark, path, state, digits, batch_files=2, max_broadcast=broadcast).collect()}
        assert got == plain_groups(rows[:last])


def test_exact_copies_without_ids_or_rows(spark):
    path = tempfile.mkdtemp(prefix="landing-") + "/docs"
    same = [(None, "a b", *[None] * 6), (None, "ab", *[None] * 6), (4, "a b", *[None] * 6), (4, "a b", *[None] * 6), (None, None, *[None] * 6)]
    spark.createDataFrame(same, DOCS).coalesce(1).write.parquet(path)
    got = sorted(((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(spark, path).collect()))
    assert got == [(0, 0, 1, True), (0, 4, 4, False), (0, 4, 4, False), (4, 4, 4, False), (4, 4, 4, True)]
    empty = tempfile.mkdtemp(prefix="landing-") + "/docs"
    spark.createDataFrame([], DOCS).write.parquet(empty)
    assert exact_dedup.exact_duplicates(spark, empty).count() == 0


VECTORS = "vec_id bigint, embedding array<float>, label int, row string, slots int"


def plain_negatives(vectors, every):
    kept = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in vectors
            if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)]
    score = lambda a, b: sum(x * y for x, y in zip(a[2], b[2]))
    out = set()
    for a in kept:
        if a[0] % every:
            continue
        ranked = sorted(((-score(a, b), b[0], b[1]) for b in kept if b is not a))
        for p in [r for r in ranked if r[2] == a[1]][:5]:
            window = [r for r in ranked if r[2] != a[1] and -30 * p[0] <= -100 * r[0] <= -90 * p[0]][:10]
            out |= {(a[0], p[1], n, r[1], -p[0], -r[0]) for n, r in enumerate(window, start=1)}
    return out


@pytest.mark.parametrize("factor", [32, 2])
def test_hard_negatives_match_brute_force(spark, monkeypatch, factor):
    """Few and many groups of rows; ties, equal vectors, short and missing ones, and values that aren't finite."""
    monkeypatch.setattr(hard_negatives, "GROUP_FACTOR", factor)
    rng = random.Random(7)
    value = lambda: rng.choice([0.0, 0.5, -0.25, 0.125, rng.gauss(0, 1)])
    vectors = [(i, [value() for _ in range(20)], i % 3, "clash", 1) for i in range(300)]
    vectors += [(300 + i, vectors[0][1], i % 3, "clash", 1) for i in range(60)]
    vectors += [(400, None, 1, "", 1), (410, [1.0, None], 1, "", 1), (420, [math.nan], 1, "", 1), (430, [math.inf], 2, "", 1), (440, [1.0], None, "", 1),
                (None, [1.0], 1, "", 1), (450, [2.0, 1.0], 1, "", 1), (460, [], 1, "", 1), (470, [9.0] * 20, 7, "", 1)]
    table = spark.createDataFrame(vectors, VECTORS)
    got = [tuple(r) for r in hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    expected = plain_negatives(vectors, 10)
    assert len(got) == len(expected) > 1000 and set(got) == expected
    assert hard_negatives.hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0
