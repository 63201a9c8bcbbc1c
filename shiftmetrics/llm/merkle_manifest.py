"""Merkle tree over a table of documents, and the audit of a later copy against it.

Every document is a leaf. The leaves of a branch (a language) follow each other by
id; eight neighbours at a time are hashed into their parent until one node is
left, and the nodes of the branches are hashed on in the same way up to the root.

Leaves are kept in aligned blocks of 512. A block holds its lowest level as one
string of hex digests, so fixed-width substrings are the runs to hash, and what
lies left and right of a node within its run are the siblings that prove it. The
blocks' own nodes are the leaves of the next, 512 times smaller layer.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftmetrics.llm.staging import staged

# Columns that a leaf covers, in this order.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
FANOUT = 8
# Levels that a block spans, and the leaves it holds.
SPAN = 3
BLOCK = FANOUT ** SPAN
# Characters of a digest, and of a full run of siblings.
HEX = 64
RUN = FANOUT * HEX


def digest(text: Column) -> Column:
    return F.sha2(text, 256)


def leaf(columns: tuple[str, ...] = COLUMNS) -> Column:
    """Digest of a row: every value with its length in bytes in front, a null as ``-``."""
    def part(name: str) -> Column:
        value = F.col(name).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return digest(F.concat(*[part(c) for c in columns]))


def _numbered(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, counted from 0 by ``order`` within each ``branch``, and the branch's ``total``.

    Rows are dealt to tasks by range, so a branch may span any number of them; only
    the row counts per task and branch are added up.
    """
    rows = staged(nodes.repartitionByRange("branch", *order).sortWithinPartitions("branch", *order)
                  .withColumn("at", F.monotonically_increasing_id()), "merkle-order")
    task = F.shiftright("at", 33)
    counts = rows.groupBy("branch", task.alias("task")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("branch")
    before = F.sum("n").over(whole.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(F.col("branch").alias("_branch"), "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("n").over(whole).alias("total"))
    return (rows.join(counts, F.col("branch").eqNullSafe(F.col("_branch")) & (task == F.col("task")))
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift", "_branch"))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Gather each branch's nodes in blocks: the digests as one string, other columns as ``rows``."""
    carried = [c for c in nodes.columns if c not in ("branch", "total", "node")]
    gathered = (nodes.groupBy("branch", "total", F.floor(F.col("place") / BLOCK).alias("block"))
                .agg(F.array_sort(F.collect_list(F.struct("place", "node", *[c for c in carried if c != "place"]))).alias("nodes")))
    return gathered.select("branch", "total", "block", F.array_join("nodes.node", "").alias("level0"),
                           F.transform("nodes", lambda n: n.dropFields("node")).alias("rows"))


def _with_levels(blocks: DataFrame) -> DataFrame:
    """Hash the block's digests upwards until its branch has one node, at most ``SPAN`` times.

    All blocks of a branch take the same number of steps, ``height``. ``node`` is what remains.
    """
    def parents(level: Column) -> Column:
        runs = F.sequence(F.lit(0), F.ceil(F.length(level) / RUN).cast("int") - 1)
        return F.array_join(F.transform(runs, lambda i: digest(level.substr(i * RUN + 1, F.lit(RUN)))), "")

    height = F.lit(SPAN)
    for steps in reversed(range(SPAN)):
        height = F.when(F.col("total") <= FANOUT ** steps, steps).otherwise(height)
    out = blocks.withColumn("height", height)
    for k in range(1, SPAN + 1):
        below = F.col(f"level{k - 1}")
        out = out.withColumn(f"level{k}", F.when(F.col("height") >= k, parents(below)).otherwise(below))
    return out.withColumnRenamed(f"level{SPAN}", "node")


class Tree(NamedTuple):
    """Layers of blocks from the leaves up, and the last ``node`` of every ``branch``."""

    layers: list[DataFrame]
    tops: DataFrame


def _tree(nodes: DataFrame) -> Tree:
    """Build the layers over ``nodes(branch, total, place, node, ...)``."""
    layers: list[DataFrame] = []
    while True:
        layers.append(staged(_blocks(nodes), "merkle-blocks"))
        nodes = _with_levels(layers[-1]).select("branch", F.ceil(F.col("total") / BLOCK).alias("total"),
                                                F.col("block").alias("place"), "node")
        if layers[-1].where(F.col("total") > BLOCK).isEmpty():
            return Tree(layers, staged(nodes.select("branch", "node"), "merkle-tops"))


def _proofs(layers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Siblings of every leaf, lowest level first, with the columns that the leaves carry.

    ``above(branch, proof, ...)`` has the siblings of each branch's last node.
    """
    def sides(i: Column) -> Column:
        levels = []
        for k in range(SPAN):
            own = F.floor(i / FANOUT ** k).cast("int")
            left, level = own % FANOUT, F.col(f"level{k}")
            levels.append(F.struct(level.substr((own - left) * HEX + 1, left * HEX).alias("left"),
                                   level.substr((own + 1) * HEX + 1, (FANOUT - 1 - left) * HEX).alias("right")))
        return F.slice(F.array(*levels), F.lit(1), F.col("height"))

    kept = [c for c in above.columns if c not in ("branch", "proof")]
    above = above.withColumn("block", F.lit(0).cast("long"))
    for layer in reversed(layers):
        above = above.withColumnRenamed("branch", "_branch").withColumnRenamed("block", "_block")
        rows = F.transform("rows", lambda r, i: r.withField("node", F.col("level0").substr(i * HEX + 1, F.lit(HEX)))
                           .withField("proof", F.concat(sides(i), F.col("proof"))))
        above = (_with_levels(layer).drop("node")
                 .join(above, F.col("branch").eqNullSafe(F.col("_branch")) & (F.col("block") == F.col("_block")))
                 .select("branch", *kept, F.inline(rows)).withColumnRenamed("place", "block"))
    return above.drop("block")


def folded(node: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings."""
    return F.aggregate(proof, node, lambda own, level: digest(F.concat(level["left"], own, level["right"])))


def proof_text(proof: Column) -> Column:
    """All siblings of a proof in one string, level by level and from left to right."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), "")


def _leaves(docs: DataFrame, columns: tuple[str, ...], branch: str) -> DataFrame:
    return docs.select(F.col(branch).alias("branch"), "doc_id", leaf(columns).alias("node"))


def _trees(leaves: DataFrame) -> tuple[Tree, Tree]:
    """The tree of every branch, and the tree over the branches."""
    trees = _tree(_numbered(leaves, ["doc_id", "node"]))
    tops = trees.tops.select(F.lit(0).alias("branch"), F.col("branch").alias("name"), "node")
    return trees, _tree(_numbered(tops, ["name"]))


def manifest(docs: DataFrame, columns: tuple[str, ...] = COLUMNS, branch: str = "lang") -> DataFrame:
    """One row per branch of ``docs``: its name, ``documents``, ``subroot``, and the ``root`` of all.

    A null branch is one of its own. Equal rows are leaves of their own. An empty table has no row.
    """
    trees, over = _trees(_leaves(docs, columns, branch))
    sizes = trees.layers[0].groupBy("branch").agg(F.max("total").alias("documents")).withColumnRenamed("branch", "_branch")
    return (trees.tops.join(sizes, F.col("branch").eqNullSafe(F.col("_branch")))
            .select(F.col("branch").alias(branch), "documents", F.col("node").alias("subroot"),
                    over.tops.select("node").scalar().alias("root")))


def audited(docs: DataFrame, received: DataFrame, columns: tuple[str, ...] = COLUMNS, branch: str = "lang") -> DataFrame:
    """Check every document of ``docs`` in a copy, ``received``, by its siblings in the tree of ``docs``.

    Returns one row per row of ``docs``: ``doc_id, leaf, subroot, root, proof``, the
    ``folded_root`` that the received document leads to, and whether it is ``verified``,
    that is, leads to ``root``. A document is looked up by its id and then by its content,
    so rows that share an id, or have none, are each found. A document missing
    from the copy has a null ``folded_root`` and isn't verified; one that only the copy has is
    not listed. Null and empty values differ. Other columns are left alone.
    """
    copies = staged(received.select("doc_id", leaf(columns).alias("found")).distinct(), "merkle-received")
    same = copies.select(F.col("doc_id").alias("_id"), "found")
    # Where the document's own content is gone, another under its id is what became of it.
    other = copies.groupBy(F.col("doc_id").alias("_other")).agg(F.min("found").alias("changed"))
    leaves = staged(_leaves(docs, columns, branch), "merkle-leaves")
    leaves = (leaves.join(same, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("node") == F.col("found")), "left")
              .join(other, F.col("doc_id").eqNullSafe(F.col("_other")), "left")
              .select("branch", "doc_id", "node", F.coalesce("found", "changed").alias("found")))
    trees, over = _trees(leaves)
    root = over.tops.select("node").scalar()
    start = over.tops.select("branch", F.array().cast("array<struct<left:string,right:string>>").alias("proof"))
    branches = _proofs(over.layers, start).select(F.col("name").alias("branch"), F.col("node").alias("subroot"), "proof")
    proofs = _proofs(trees.layers, branches)
    return (proofs.select("doc_id", F.col("node").alias("leaf"), "subroot", root.alias("root"), "proof",
                          folded(F.col("found"), F.col("proof")).alias("folded_root"))
            .withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))))
