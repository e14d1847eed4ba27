"""A Merkle tree over a dataset, and versions of it that differ in one leaf.

Every document is a leaf, and every two consecutive nodes have their digest as
parent. Each language is a branch with a tree of its own; the branches' roots
are the leaves of the tree above them. The trees are built and read in aligned
blocks of 1,024 nodes, each in its own task.

Trees are persistent. A changed leaf makes a new version that copies only the
leaf's ancestors, at most ten in a block, and shares every other node with the
original. Above its block the version goes on along the path that the blocks
above have handed down.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.llm.tables import read_table, stored

#: Levels in a block: it holds 2 ** BLOCK_LEVELS nodes.
BLOCK_LEVELS = 10
_TEXTS = pa.list_(pa.string())


def parent(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


class Tree:
    """The nodes of one block, ``levels`` levels above its leaves."""

    def __init__(self, leaves: list[str], levels: int):
        self.rows = [leaves]
        for _ in range(levels):
            below = self.rows[-1]
            self.rows.append([parent(*below[k:k + 2]) for k in range(0, len(below), 2)])

    @property
    def root(self) -> str:
        return self.rows[-1][0]

    def siblings(self, place: int) -> tuple[list[str], list[str]]:
        """The nodes to the left and to the right of a leaf's path, one of each
        for every level; empty where there is none."""
        left, right = [], []
        for row in self.rows[:-1]:
            odd = place & 1
            left.append(row[place - 1] if odd else "")
            right.append("" if odd or place + 1 == len(row) else row[place + 1])
            place >>= 1
        return left, right


def version(leaf: str, left: Iterable[str], right: Iterable[str]) -> list[str]:
    """The nodes that a version with this leaf copies, from the leaf to the
    root. It shares all others with the tree that its siblings come from."""
    copied = [leaf]
    for before, after in zip(left, right):
        copied.append(parent(before, copied[-1], after))
    return copied


# ----------------------------------------------------------- blocks

def _numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Adds ``place``, counted from 0 in each branch, and ``total``.

    The rows are range-partitioned and sorted. Each partition then needs only
    the number of rows that its branches have in the partitions before it.
    """
    keys = ["branch", *order]
    rows = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
                  .withColumn("id", F.monotonically_increasing_id())
                  .withColumn("part", F.shiftright("id", 33)), "merkle-nodes")
    branch = Window.partitionBy("branch")
    parts = (rows.groupBy("branch", "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
             .select("branch", "part", F.sum("n").over(branch).alias("total"),
                     (F.sum("n").over(branch.orderBy("part")) - F.col("n") - F.col("first")).alias("shift")))
    return (rows.join(parts, ["branch", "part"])
            .select(*rows.drop("id", "part").columns, "total", (F.col("id") + F.col("shift")).alias("place")))


def _blocks(nodes: DataFrame, depth: int) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("place", depth))


def _tree(block: pa.Table, depth: int) -> tuple[pa.Table, Tree]:
    """A block in order and its tree; the last block of a branch ends in the
    branch's root."""
    block = block.sort_by("place")
    levels = (block["total"][0].as_py() - 1).bit_length()
    return block, Tree(block["node"].to_pylist(), min(depth, levels))


def _block_roots(nodes: DataFrame, depth: int) -> DataFrame:
    """The nodes that the blocks of ``branch, place, total, node`` end in."""

    def root(block: pa.Table) -> pa.Table:
        block, tree = _tree(block, depth)
        return pa.table({"branch": block["branch"][:1], "place": block["block"][:1],
                         "total": [(block["total"][0].as_py() - 1 >> depth) + 1], "node": [tree.root]})

    return (_blocks(nodes.select("branch", "place", "total", "node"), depth).groupBy("branch", "block")
            .applyInArrow(root, "branch string, place long, total long, node string"))


def _levels_of_blocks(nodes: DataFrame, depth: int) -> list[DataFrame]:
    """The given nodes, their blocks' roots and so on, up to one per branch."""
    levels, largest = [nodes], nodes.agg(F.max("total")).first()[0]
    while largest > 1:
        levels.append(stored(_block_roots(levels[-1], depth), "merkle-roots"))
        largest = (largest - 1 >> depth) + 1
    return levels


def _paths(nodes: DataFrame, above: DataFrame | None, depth: int) -> DataFrame:
    """``branch, block, left, right, subroot, root``: what stands beside the
    path from each node to the root. ``above`` has the same for the nodes'
    blocks; a node is in turn the root of the block with its place."""

    def paths(block: pa.Table, above: pa.Table | None) -> pa.Table:
        block, tree = _tree(block, depth)
        upper = above.to_pylist()[0] if above is not None else {"left": [], "right": [], "subroot": None, "root": tree.root}
        found = [tree.siblings(k) for k in range(len(block))]
        return pa.table({"branch": block["branch"], "block": block["place"],
                         "left": pa.array([left + upper["left"] for left, _ in found], _TEXTS),
                         "right": pa.array([right + upper["right"] for _, right in found], _TEXTS),
                         "subroot": pa.array([upper["subroot"]] * len(block), pa.string()),
                         "root": [upper["root"]] * len(block)})

    schema = "branch string, block long, left array<string>, right array<string>, subroot string, root string"
    blocks = _blocks(nodes.select("branch", "place", "total", "node"), depth).groupBy("branch", "block")
    if above is None:
        return blocks.applyInArrow(lambda block: paths(block, None), schema)
    return blocks.cogroup(above.groupBy("branch", "block")).applyInArrow(paths, schema)


def _proofs(leaves: DataFrame, above: DataFrame, depth: int) -> DataFrame:
    """The path of every leaf with its key, and the version that its changed
    node makes."""

    def proofs(block: pa.Table, above: pa.Table) -> pa.Table:
        block, tree = _tree(block, depth)
        upper = above.to_pylist()[0]
        proof, copied, folded = [], [], []
        for k, (node, changed) in enumerate(zip(block["node"].to_pylist(), block["changed"].to_pylist())):
            left, right = tree.siblings(k)
            left, right = left + upper["left"], right + upper["right"]
            nodes = version(changed or node, left, right)
            proof.append([node for pair in zip(left, right) for node in pair if node])
            copied.append(nodes if changed else None)
            folded.append(nodes[-1])
        return pa.table({"doc_id": block["doc_id"], "leaf": block["node"], "subroot": [upper["subroot"]] * len(block),
                         "root": [upper["root"]] * len(block), "proof": pa.array(proof, _TEXTS),
                         "copied": pa.array(copied, _TEXTS), "folded_root": folded})

    return (_blocks(leaves, depth).groupBy("branch", "block").cogroup(above.groupBy("branch", "block"))
            .applyInArrow(proofs, PROOF_SCHEMA))


# ----------------------------------------------------------- datasets

PROOF_SCHEMA = ("doc_id long, leaf string, subroot string, root string, proof array<string>, copied array<string>, "
                "folded_root string")


def leaf(*fields: Column) -> Column:
    """The digest of a row: each field with its length in bytes, null as ``-``."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-"))
                             for x in texts)), 256)


def manifest(docs: DataFrame, changed: Column | None = None, depth: int = BLOCK_LEVELS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, source, lang, n_chars, text):

    * ``leaf``, its language's ``subroot`` and the dataset's ``root``;
    * ``proof``: the nodes beside its path to the root, upwards;
    * ``copied``: the nodes of its own version, from ``changed`` up to that
      version's root. ``changed`` gives the digest of a changed row and null for
      all others, which have no version;
    * ``folded_root``: the root recomputed from the changed, else from the
      original leaf.

    Leaves stand in the order of doc_id, languages in the order of their bytes,
    null first. Any column may be null. Repeated rows are leaves of their own.
    Other columns are ignored. An empty table has no tree and gives no rows.
    """
    leaves = _numbered(docs.select(
        F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("branch"), F.col("doc_id").cast("long"),
        leaf(*(F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text"))).alias("node"),
        (F.lit(None).cast("string") if changed is None else changed).alias("changed")), "doc_id", "node")
    if leaves.isEmpty():
        return docs.sparkSession.createDataFrame([], PROOF_SCHEMA)
    levels = _levels_of_blocks(leaves, depth)
    branches = stored(_numbered(levels[-1].select(F.lit("").alias("branch"), F.col("branch").alias("name"), "node"),
                                "name"), "merkle-branches")
    above = None
    for nodes in reversed(_levels_of_blocks(branches, depth)):
        above = stored(_paths(nodes, above, depth), "merkle-paths")
    # A branch's only block at its last level ends in the branch's root.
    above = (above.drop("branch", "subroot").join(branches.withColumnRenamed("place", "block"), "block")
             .select(F.col("name").alias("branch"), F.lit(0).cast("long").alias("block"), "left", "right",
                     F.col("node").alias("subroot"), "root"))
    for nodes in reversed(levels[1:-1]):
        above = stored(_paths(nodes, above, depth), "merkle-paths")
    return _proofs(leaves, above, depth)


def verified_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof, checked against a version in which about one in
    seven documents has a wrong character count."""
    docs = read_table(spark, folder, "documents")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = F.when(altered & F.col("n_chars").isNotNull(), leaf(
        F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars") + 1, F.col("text")))
    return manifest(docs, changed).select(
        "doc_id", "leaf", "subroot", "root", F.sha2(F.array_join("proof", ""), 256).alias("proof_sha256"),
        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
