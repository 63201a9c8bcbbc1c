"""Exact Jaccard self-join of documents on sets of word n-grams.

Two sets that are similar enough differ in a bounded number of elements. Hashing
the universe of n-grams into more segments than that bound leaves at least one
segment in which the two agree (pigeonhole). Sets are banded by size; each band
has its own number of segments. A few segments per band are also indexed with
each single element left out, which counts double, so that empty segments, which
would put unrelated documents together, need no index entries.

Documents that meet under a segment's hash are candidates. They are first compared
by bitmaps of about a bit per n-gram: where two bitmaps differ, the sets differ,
which rules out nearly all pairs at a small part of the sets' size. Only documents
under the same hash are compared, as common passages would chain most of a large
corpus into one cluster. What is near by its bitmaps forms clusters. Within them,
whole sets are compared exactly where their bitmaps are near, stopping early for
documents already linked, and the links give the components.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.llm.components import connected_components
from shiftmetrics.llm.staging import staged
from shiftmetrics.llm.word_hashes import WordHasher, mix, slices, windows

NGRAM = 4
MIN_PERCENT = 85
# Each size band reaches this much further than the one before.
BAND_GROWTH = 1.4
# Standard deviations above the expected number of empty segments that a band makes up for.
SPREAD = 2.3
# Sets of a cluster compared in one task; larger clusters are split into pairs of blocks.
BLOCK_SETS = 4_000
# Candidates of one hash up to this number are compared pair by pair, many hashes at once.
FEW_SETS = 64
# Candidate documents broadcast at most (16 bytes each); beyond, the join shuffles.
MAX_BROADCAST_CANDIDATES = 1_000_000


@cache
def bands(percent: int, largest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First size, number of segments and number of doubly indexed segments of each band."""
    starts, segments, doubled = [1], [], []
    while starts[-1] <= largest:
        low = starts[-1]
        top = max(low, math.ceil(low * BAND_GROWTH) - 1)
        differ = (100 - percent) * (top + top * 100 // percent) // (100 + percent)
        m = differ + 1
        # Make up for as many empty segments as nearly all sets of the band have.
        empty = m * math.exp(-low / m)
        starts.append(top + 1)
        segments.append(m)
        doubled.append(min(m, math.ceil(empty + SPREAD * math.sqrt(empty))))
    return np.array(starts[:-1]), np.array(segments), np.array(doubled)


def shingle_sets(words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, sorted, and how many each text has."""
    grams, at = windows(words, n)
    owner = words.owners()[at]
    # A text of fewer words is one n-gram itself.
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    if len(short):
        firsts = words.firsts()[short]
        whole = words.counts[short].astype(np.uint64)
        for k in range(n - 1):
            has = words.counts[short] > k
            whole[has] = mix(whole[has] ^ words.hashes[firsts[has] + k])
        place = np.searchsorted(owner, short)
        grams, owner = np.insert(grams, place, whole), np.insert(owner, place, short)
    sizes = np.bincount(owner, minlength=len(words.counts))
    ends = np.cumsum(sizes)
    # Texts lie one after the other, so each is sorted by itself.
    for start, end in zip((ends - sizes)[sizes > 1].tolist(), ends[sizes > 1].tolist()):
        grams[start:end].sort()
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    return grams[new], np.bincount(owner[new], minlength=len(words.counts))


def fingerprints(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One hash per set, whatever the order of its elements."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(grams), dtype=np.uint64)])
    ends = np.cumsum(counts)
    return mix(total[ends] - total[ends - counts] + counts.astype(np.uint64)).view(np.int64)


def parity_maps(grams: np.ndarray, counts: np.ndarray) -> list[bytes | None]:
    """One bitmap per set: whether an odd number of its elements fall on each bit.

    It has a power of two of bits, at least as many as the set has elements. Two sets differ
    in at least as many elements as their bitmaps differ in bits.
    """
    widths = map_widths(counts)
    starts = np.cumsum(widths) - widths
    owner = np.repeat(np.arange(len(counts)), counts)
    places = (mix(grams ^ np.uint64(0x2545F4914F6CDD1D)) & (widths[owner] - 1).astype(np.uint64)).astype(np.int64)
    bits = np.packbits((np.bincount(starts[owner] + places, minlength=int(widths.sum())) & 1).astype(np.uint8))
    return [bits[s // 8:(s + w) // 8].tobytes() if n else None for s, w, n in zip(starts.tolist(), widths.tolist(), counts.tolist())]


def map_widths(counts: np.ndarray) -> np.ndarray:
    """Bits of the bitmaps of sets of these sizes."""
    return 1 << np.maximum(6, np.ceil(np.log2(np.maximum(counts, 1)))).astype(np.int64)


def segment_keys(grams: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of each set, and the set each key belongs to."""
    if not len(grams):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    starts, segments, doubled = bands(percent, 1 << max(20, int(counts.max()).bit_length()))
    own_band = np.searchsorted(starts, counts, side="right") - 1
    low_band = np.searchsorted(starts, -(-counts * percent // 100), side="right") - 1
    codes = mix(grams + np.uint64(0x5851F42D4C957F2D))
    places = mix(grams) >> np.uint64(20)
    keys, owners = [], []
    for back in range(int((own_band - low_band)[counts > 0].max()) + 1):
        band = own_band - back
        # A set of one segment only equals its copies, which are found by their fingerprint.
        sets = np.flatnonzero((counts > 0) & (band >= low_band) & (segments[np.maximum(band, 0)] > 1))
        if not len(sets):
            continue
        m = np.zeros(len(counts), dtype=np.int64)
        m[sets] = segments[band[sets]]
        base = np.cumsum(m) - m
        inside = np.repeat(m > 0, counts)
        owner = np.repeat(np.arange(len(counts)), counts)[inside]
        code = codes[inside]
        segment = (places[inside] % m[owner].astype(np.uint64)).astype(np.int64)
        slot = base[owner] + segment
        sums = np.zeros(int(m.sum()), dtype=np.uint64)
        np.add.at(sums, slot, code)
        size = np.bincount(slot, minlength=len(sums))
        of = np.repeat(np.arange(len(counts)), m)
        number = np.arange(len(sums)) - base[of]
        twice = number < doubled[band[of]]
        label = mix((band[of].astype(np.uint64) << np.uint64(32)) + number.astype(np.uint64))
        # Matches that only an empty segment can show, against what the band makes up for.
        void = np.bincount(of, weights=np.where(size == 0, 1 + twice, (size == 1) & twice), minlength=len(counts))
        sparse = void > np.where(m > 0, doubled[np.maximum(band, 0)], 0)
        full = (size > 0) | sparse[of]
        left_out = twice[slot] & ((size[slot] > 1) | sparse[owner])
        keys += [mix(sums[full] ^ label[full]), mix((sums[slot] - code)[left_out] ^ label[slot][left_out])]
        owners += [of[full], owner[left_out]]
    if not keys:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return np.concatenate(keys), np.concatenate(owners)


def _described(docs: DataFrame, n: int) -> DataFrame:
    """Each document with the size, fingerprint and bitmap of its set."""
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in batches:
            for part in slices(batch, "text"):
                grams, counts = shingle_sets(hasher(part.column("text")), n)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(fingerprints(grams, counts), mask=counts == 0),
                     pa.array(parity_maps(grams, counts), pa.binary())], names=["doc_id", "n_shingles", "set_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(describe, f"doc_id {id_type}, n_shingles bigint, set_id bigint, bits binary")


def _entries(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The index: ``set_id`` of each set under each of its keys."""
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, seen = WordHasher(lower=True), set()
        for batch in batches:
            for part in slices(batch, "text"):
                grams, counts = shingle_sets(hasher(part.column("text")), n)
                sums = fingerprints(grams, counts)
                keys, owner = segment_keys(grams, counts, percent)
                order = np.argsort(owner, kind="stable")
                keys, owner = keys[order].view(np.int64), owner[order]
                # Copies met before in this task need no second set of keys.
                fresh = np.zeros(len(counts), dtype=bool)
                for i, s in enumerate(sums.tolist()):
                    fresh[i] = s not in seen
                    seen.add(s)
                keep = fresh[owner]
                yield pa.RecordBatch.from_arrays([pa.array(sums[owner[keep]]), pa.array(keys[keep])], names=["set_id", "key"])

    return docs.select("text").mapInArrow(index, "set_id bigint, key bigint")


class Bitmaps:
    """Bitmaps of a cluster's sets by width, with each also folded to half its width."""

    def __init__(self, sizes: np.ndarray, bits: list[bytes]):
        self.sizes = sizes
        self.widths = map_widths(sizes)
        self.whole, self.half, self.at = {}, {}, np.zeros(len(sizes), dtype=np.int64)
        for width in np.unique(self.widths).tolist():
            own = np.flatnonzero(self.widths == width)
            self.at[own] = np.arange(len(own))
            rows = np.frombuffer(b"".join(bits[i] for i in own), dtype=np.uint8).reshape(len(own), width // 8)
            self.whole[width] = rows.view(np.uint64)
            # Elements that fell on a bit of either half fall on the same bit of the narrower map.
            self.half[width] = (rows[:, :width // 16] ^ rows[:, width // 16:]).copy()

    def near(self, a: int | np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
        """Which of ``others`` may be similar enough to set ``a``, or each to its own one of ``a``."""
        both = self.sizes[a] + self.sizes[others]
        fits = 100 * np.minimum(self.sizes[a], self.sizes[others]) >= percent * np.maximum(self.sizes[a], self.sizes[others])
        for width in np.unique(self.widths[a]).tolist():
            for other in (width // 2, width, 2 * width):
                own = np.flatnonzero(fits & (self.widths[a] == width) & (self.widths[others] == other))
                if not len(own):
                    continue
                at, rows = self.at[a[own] if np.ndim(a) else a], self.at[others[own]]
                if other == width:
                    differ = self.whole[width][rows] ^ self.whole[width][at]
                elif other == 2 * width:
                    differ = self.half[other][rows] ^ self.whole[width].view(np.uint8)[at]
                else:
                    differ = self.whole[other].view(np.uint8)[rows] ^ self.half[width][at]
                fits[own] = (100 + percent) * np.bitwise_count(differ).sum(axis=1, dtype=np.int64) <= (100 - percent) * both[own]
        return fits


class OpenSets:
    """Sets of a group that no search has reached yet.

    Their bitmaps stand in columns, so one set is compared with all of them in few steps.
    """

    def __init__(self, maps: Bitmaps, percent: int):
        self.maps, self.percent = maps, percent
        self.open = np.ones(len(maps.sizes), dtype=bool)
        self.columns = {}
        for width, rows in maps.whole.items():
            half = maps.half[width].view(np.uint64) if width > 64 else rows[:, :0]
            self.columns[width] = np.flatnonzero(maps.widths == width), rows.T.copy(), half.T.copy()

    def near(self, a: int) -> np.ndarray:
        """Open sets that may be similar enough to set ``a``."""
        maps, percent, found = self.maps, self.percent, [np.zeros(0, dtype=np.int64)]
        width, at, size = int(maps.widths[a]), maps.at[a], maps.sizes[a]
        for other in (width // 2, width, 2 * width):
            if other not in self.columns:
                continue
            own, whole, half = self.columns[other]
            still = self.open[own]
            if 4 * np.count_nonzero(still) < 3 * len(own):
                own, whole, half = self.columns[other] = own[still], whole[:, still], half[:, still]
                still = still[still]
            if not len(own):
                continue
            mine = maps.half[width].view(np.uint64)[at] if other < width else maps.whole[width][at]
            differ = np.bitwise_count((half if other > width else whole) ^ mine[:, None]).sum(axis=0, dtype=np.uint32)
            sizes = maps.sizes[own]
            found.append(own[still & ((100 + percent) * differ.astype(np.int64) <= (100 - percent) * (size + sizes))
                             & (100 * np.minimum(size, sizes) >= percent * np.maximum(size, sizes))])
        return np.concatenate(found)


def connecting_links(maps: Bitmaps, block: np.ndarray, percent: int,
                     similar: Callable[[int, np.ndarray], np.ndarray] | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets whose bitmaps are near; with two blocks, only pairs across them count.

    Works outwards from one set at a time and compares it only with sets that are not
    connected yet. ``similar`` tells which of the near sets are linked, all by default.
    """
    across = block.min() != block.max()
    rest, links = OpenSets(maps, percent), []
    for first in range(len(block)):
        if not rest.open[first]:
            continue
        rest.open[first] = False
        queue = [first]
        while queue:
            a = queue.pop()
            found = rest.near(a)
            if across:
                found = found[block[found] != block[a]]
            if similar and len(found):
                found = found[similar(a, found)]
            rest.open[found] = False
            links += [(a, b) for b in found.tolist()]
            queue += found.tolist()
    return links


def near_in_groups(group: np.ndarray, sizes: np.ndarray, bits: list[bytes], block: np.ndarray, percent: int) -> np.ndarray:
    """Links, two columns of places, that connect all sets of a group whose bitmaps are near; a group's sets lie together."""
    starts = np.flatnonzero(np.diff(group, prepend=group[:1] - 1))
    members = np.diff(starts, append=len(group))
    few = np.flatnonzero(np.repeat(members <= FEW_SETS, members))
    maps = Bitmaps(sizes[few], [bits[i] for i in few])
    links, left = [], np.arange(len(few))
    for step in range(1, FEW_SETS):
        left = left[left + step < len(few)]
        left = left[group[few[left]] == group[few[left + step]]]
        if not len(left):
            break
        hit = left[maps.near(left, left + step, percent)]
        links.append(np.stack([few[hit], few[hit + step]], axis=1))
    for start, n in zip(starts[members > FEW_SETS].tolist(), members[members > FEW_SETS].tolist()):
        own = slice(start, start + n)
        found = connecting_links(Bitmaps(sizes[own], bits[own]), block[own], percent)
        links.append(np.array(found, dtype=np.int64).reshape(-1, 2) + start)
    return np.concatenate(links) if links else np.zeros((0, 2), dtype=np.int64)


def _in_blocks(members: DataFrame) -> DataFrame:
    """Copy the sets of clusters of several blocks to every pair of blocks that theirs is part of."""
    pairs = F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.least(F.col("block"), other).alias("low"), F.greatest(F.col("block"), other).alias("high"))))
    return members.withColumn("block", F.pmod("set_id", "blocks")).withColumn("pair", pairs)


def _with_blocks(clusters: DataFrame, block_sets: int) -> DataFrame:
    """Add the number of ``blocks`` that each set's cluster is compared in."""
    return clusters.join(clusters.groupBy("cluster").agg(F.ceil(F.count("*") / block_sets).alias("blocks")), "cluster")


def _candidates(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``set_id, cluster`` of all sets that share a key with another one; a set may be in many clusters.

    A key's sets are named after the smallest and largest of them, so the many keys that
    the same near copies share make one cluster.
    """
    same_key = Window.partitionBy("key")
    return (_entries(docs, n, percent)
            .select("set_id", F.min("set_id").over(same_key).alias("low"), F.max("set_id").over(same_key).alias("high"))
            .where("low <> high").select("set_id", F.xxhash64("low", "high").alias("cluster")).distinct())


def _split(candidates: DataFrame, sets: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """Clusters ``(set_id, cluster)`` of sets that are connected by near bitmaps among ``candidates``; single ones go."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: pa.Table) -> pa.RecordBatch:
            group, ids, sizes, block = (rows.column(c).to_numpy() for c in ("group", "set_id", "n_shingles", "block"))
            found = near_in_groups(group, sizes, rows.column("bits").to_pylist(), block, percent)
            return pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], names=["a", "b"])

        # The last group of a batch may go on in the next one.
        open_group: list[pa.RecordBatch] = []
        for batch in batches:
            group = batch.column("group").to_numpy()
            last = int(np.searchsorted(group, group[-1])) if len(group) else 0
            if open_group and len(group) and (last or group[0] != open_group[-1].column("group")[0].as_py()):
                yield links(pa.Table.from_batches([*open_group, batch.slice(0, last)]))
                open_group = []
            elif last:
                yield links(pa.Table.from_batches([batch.slice(0, last)]))
            if len(group):
                open_group.append(batch.slice(last))
        if open_group:
            yield links(pa.Table.from_batches(open_group))

    dealt = (_in_blocks(_with_blocks(candidates, block_sets).join(sets, "set_id"))
             .select(F.xxhash64("cluster", "pair").alias("group"), "set_id", "block", "n_shingles", "bits")
             .repartition("group").sortWithinPartitions("group"))
    links = connected_components(dealt.mapInArrow(compare, "a bigint, b bigint"))
    return links.select(F.col("node").alias("set_id"), F.col("root").alias("cluster"))


def linked_sets(sets: list[np.ndarray], block: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets; with two blocks, only pairs across them count.

    Only sets whose bitmaps are near are compared element by element.
    """
    sizes = np.array([len(s) for s in sets])
    grams = np.concatenate(sets)
    maps = Bitmaps(sizes, parity_maps(grams.view(np.uint64), sizes))
    kinds, flat = np.unique(grams, return_inverse=True)
    firsts = np.cumsum(sizes) - sizes
    mark = np.zeros(len(kinds), dtype=bool)

    def similar(a: int, others: np.ndarray) -> np.ndarray:
        mine = flat[firsts[a]:firsts[a] + sizes[a]]
        counts = sizes[others]
        starts = np.cumsum(counts) - counts
        mark[mine] = True
        shared = np.add.reduceat(mark[flat[np.arange(counts.sum()) + np.repeat(firsts[others] - starts, counts)]], starts, dtype=np.int64)
        mark[mine] = False
        return 100 * shared >= percent * (sizes[a] + counts - shared)

    return connecting_links(maps, block, percent, similar)


def _verified(docs: DataFrame, members: DataFrame, n: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` between sets of a cluster that are similar enough.

    ``members(doc_id, set_id, cluster, blocks)`` names one document per set.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(lower=True)
        for batch in batches:
            for part in slices(batch, "text"):
                grams, counts = shingle_sets(hasher(part.column("text")), n)
                offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                rows = pa.RecordBatch.from_arrays(
                    [part.column("set_id"), part.column("cluster"), part.column("blocks"),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(grams.view(np.int64)))],
                    names=["set_id", "cluster", "blocks", "grams"])
                # Another text under the same id has another set.
                yield rows.filter(pa.array(fingerprints(grams, counts) == part.column("set_id").to_numpy()))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("set_id")
        ids = group["set_id"].to_numpy()
        links = linked_sets([np.asarray(g) for g in group["grams"]], group["block"].to_numpy(), percent)
        return pd.DataFrame({"a": [ids[a] for a, _ in links], "b": [ids[b] for _, b in links]}, dtype="int64")

    found = (docs.select("doc_id", "text").join(members, "doc_id").select("text", "set_id", "cluster", "blocks")
             .mapInArrow(sets, "set_id bigint, cluster bigint, blocks bigint, grams array<bigint>"))
    return (_in_blocks(found).groupBy("cluster", "pair").applyInPandas(compare, "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, ngram: int = NGRAM, min_percent: int = MIN_PERCENT,
                    block_sets: int = BLOCK_SETS, max_broadcast: int = MAX_BROADCAST_CANDIDATES) -> DataFrame:
    """Group documents linked by similar sets of word n-grams.

    Returns ``doc_id, n_shingles, component_id`` for every row of
    ``docs(doc_id, text)``; ``component_id`` is the smallest id reachable over
    links, the document's own included. A text with fewer words than an n-gram is
    one n-gram; null and empty texts link with nothing. N-grams are compared by
    64-bit hashes. Rows that share an id are told apart by their texts.
    """
    index = staged(_described(docs, ngram), "shingle-sets")
    candidates = staged(_candidates(docs, ngram, min_percent), "candidates")
    own = index.where("set_id is not null")
    one_each = own.groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("bits").alias("bits"))
    clusters = staged(_split(candidates, one_each, min_percent, block_sets), "clusters")
    members = (own.select("set_id", "doc_id").join(_with_blocks(clusters, block_sets), "set_id")
               .groupBy("set_id", "cluster", "blocks").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "set_id", "cluster", "blocks"))
    members = staged(members, "cluster-members")
    if members.count() <= max_broadcast:
        members = F.broadcast(members)
    roots = staged(connected_components(_verified(docs, members, ngram, min_percent)), "components")
    # Documents without a set stand alone under their own id.
    own = index.select("doc_id", "n_shingles", "set_id").join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("root"))
    lowest = own.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("lowest"))
    return own.join(lowest, "root", "left").select("doc_id", "n_shingles", F.coalesce("lowest", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, ngram: int = NGRAM, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, columns unchanged.

    Rows that share an id, or have none, are judged each by its own text. A document
    with an id stays rather than one without. Of rows with the same id and text, the
    smallest by its columns stays. Null and empty texts all stay.
    """
    key = F.struct(F.col("doc_id").isNull().alias("nameless"), "doc_id", F.xxhash64("text").alias("text"))
    groups = near_duplicates(docs.select(key.alias("doc_id"), "text"), ngram, min_percent)
    marked = (groups.where("n_shingles > 0").groupBy(F.col("doc_id").alias("_key"))
              .agg((F.min("component_id") != F.col("_key")).alias("_extra"), F.count("*").alias("_rows"))
              .where("_extra or _rows > 1"))
    marked = staged(marked, "extra-documents")
    kept = docs.join(marked, key.eqNullSafe(F.col("_key")), "left_anti").select(*docs.columns)
    repeated = marked.where("not _extra")
    if repeated.isEmpty():
        return kept
    one = (docs.join(repeated, key.eqNullSafe(F.col("_key"))).groupBy("_key")
           .agg(F.min(F.struct(*docs.columns)).alias("row")).select("row.*"))
    return kept.unionByName(one)
