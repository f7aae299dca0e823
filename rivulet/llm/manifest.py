"""A Merkle manifest of a dataset: one digest per row, one tree per group, one root for all.

Every 16 consecutive nodes become one, until a tree has a single node. Three levels make an
aligned block of 4,096 nodes, which one task builds; the roots of all blocks are the leaves of
the next round. Rounds grow with the logarithm of the table, and no block grows with it.

Versions are persistent. A row that is found changed gets a tree of its own which shares every
untouched node: only the ancestors of its leaf are copied, first inside its block and then
along the block's path to the root, which came down from the rounds above. Its root differs
from the recorded one exactly if the row does.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W
from pyspark.sql.types import StructType

FANOUT = 16
BLOCK_LEVELS = 3
BLOCK = FANOUT ** BLOCK_LEVELS
DIGEST_CHARS = 64
#: A path holds, for every level above a node, its siblings' digests on the left and on the right.
PATH = "array<struct<left:string,right:string>>"


class Step(NamedTuple):
    left: str
    right: str


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 over columns, each as ``-`` if null and else as byte count, colon and value."""
    texts = [F.col(c).cast("string") if isinstance(c, str) else c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]).cast("binary"), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes: list[str], size: int) -> list[list[str]]:
    """The runs of siblings on each level of a block, and last its top node as a run of its own.

    ``size`` counts the whole tree's nodes on the block's lowest level.
    """
    levels = []
    for _ in range(BLOCK_LEVELS):
        if size == 1:
            break
        levels.append(["".join(nodes[i: i + FANOUT]) for i in range(0, len(nodes), FANOUT)])
        nodes, size = [digest(run) for run in levels[-1]], -(-size // FANOUT)
    return [*levels, nodes]


def path_in_block(levels: list[list[str]], place: int) -> list[Step]:
    """The siblings of the node at ``place`` and of its ancestors inside the block."""
    path = []
    for runs in levels[:-1]:
        run, at = runs[place // FANOUT], place % FANOUT * DIGEST_CHARS
        path.append(Step(run[:at], run[at + DIGEST_CHARS:]))
        place //= FANOUT
    return path


def copy_ancestors(node: str, path: list[Step]) -> list[str]:
    """The ancestors of a node in the version of the tree that holds it, up to the root."""
    copied = []
    for left, right in path:
        node = digest(left + node + right)
        copied.append(node)
    return copied


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add each node's ``pos`` in its tree and the tree's ``size``, without one task per tree.

    A range sort deals every tree over many tasks. Rows count on inside a partition and take
    over the number of the tree's rows in earlier partitions.
    """
    placed = nodes.sort("tree", *order).withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)).checkpoint()
    tree = W.partitionBy("tree")  # of one row per partition that holds the tree
    runs = (placed.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
            .withColumn("before", F.coalesce(F.sum("rows").over(tree.orderBy("part").rowsBetween(W.unboundedPreceding, -1)), F.lit(0)))
            .withColumn("size", F.sum("rows").over(tree)))
    return placed.join(runs, ["tree", "part"]).withColumn("pos", F.col("at") - F.col("first") + F.col("before")).drop("at", "part", "first", "before", "rows")


def _schema(nodes: DataFrame, same: tuple[str, ...], others: str) -> StructType:
    """The ``same`` columns as ``nodes`` has them, then others."""
    return StructType([nodes.schema[c] for c in same] + StructType.fromDDL(others).fields)


def _in_order(block: pa.Table) -> tuple[pa.Table, list[list[str]]]:
    block = block.sort_by("pos")
    return block, climb(block["node"].to_pylist(), block["size"][0].as_py())


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """The leaves and, for each round, the top nodes of all blocks; the last has one node for each tree."""
    schema = _schema(leaves, ("tree",), "pos bigint, size bigint, node string")

    def top(block: pa.Table) -> pa.Table:
        block, levels = _in_order(block)
        above = block.slice(0, 1)
        return pa.table({"tree": above["tree"], "pos": [above["pos"][0].as_py() // BLOCK], "size": [-(-above["size"][0].as_py() // BLOCK)], "node": levels[-1]})

    levels, size = [leaves], leaves.agg(F.max("size")).first()[0] or 1
    while len(levels) == 1 or size > 1:
        nodes = levels[-1].select("tree", "pos", "size", "node", _block().alias("block"))
        levels.append(nodes.groupBy("tree", "block").applyInArrow(top, schema).checkpoint())
        size = -(-size // BLOCK)
    return levels


def _block() -> Column:
    return F.expr(f"pos div {BLOCK}")


def _beside(nodes: DataFrame, above: DataFrame, work, schema: StructType) -> DataFrame:
    """Run ``work(block, the block's row in above)`` for every block of ``nodes``."""
    return (nodes.withColumn("block", _block()).groupBy("tree", "block")
            .cogroup(above.withColumn("block", F.col("pos")).groupBy("tree", "block")).applyInArrow(work, schema))


def _paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree, pos, path`` for the first of ``levels``, given that of the last."""
    schema = _schema(levels[0], ("tree",), f"pos bigint, path {PATH}")

    def lower(block: pa.Table, parent: pa.Table) -> pa.Table:
        block, runs = _in_order(block)
        rest = [Step(**s) for s in parent["path"][0].as_py()]
        paths = [[s._asdict() for s in path_in_block(runs, i) + rest] for i in range(block.num_rows)]
        return pa.table({"tree": block["tree"], "pos": block["pos"], "path": pa.array(paths, parent.schema.field("path").type)})

    for nodes in reversed(levels[:-1]):
        above = _beside(nodes.select("tree", "pos", "size", "node"), above, lower, schema)
    return above


def seal(rows: DataFrame, leaf: str = "leaf", found: str = "found", group: str = "source", order: str = "doc_id") -> DataFrame:
    """``order, group, leaf, subroot, root, proof_sha256, copied, folded_root`` for every row.

    ``leaf`` holds a row's recorded digest and ``found`` the digest of the row as found now. Rows
    of one ``group`` form a tree in ascending ``order`` (nulls first, ties by digest) with the
    root ``subroot``; the groups' roots in ascending order of the group (null first) form the
    tree of ``root``. ``proof_sha256`` is the digest of all siblings on the way from the leaf to
    the root, ``copied`` the new ancestors of a changed leaf (null for others), and
    ``folded_root`` the root that follows from ``found``. An empty table has no rows.
    """
    leaves = _numbered(rows.select(F.struct(F.col(group).alias("name")).alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("node"), F.col(found).alias("found")), "key", "node", "found")
    trees = _levels(leaves)
    subroots = trees[-1].select("tree", "node")
    crown = _levels(_numbered(subroots.select(F.struct(F.lit(0).alias("all")).alias("tree"), F.col("tree").alias("key"), "node"), "key"))
    at_root = crown[-1].select("tree", "pos", F.array().cast(PATH).alias("path"))
    named = crown[0].select("tree", "pos", "key", F.col("node").alias("subroot"))
    root = crown[-1].select(F.col("tree").alias("whole"), F.col("node").alias("root"))
    tops = (_paths(crown, at_root).join(named, ["tree", "pos"]).join(root, F.col("tree") == F.col("whole"))
            .select(F.col("key").alias("tree"), F.lit(0).cast("bigint").alias("pos"), "path", "subroot", "root").checkpoint())

    above = _paths(trees[1:], tops.select("tree", "pos", "path")).join(tops.select("tree", "subroot", "root"), "tree")

    def prove(block: pa.Table, parent: pa.Table) -> pa.Table:
        block, runs = _in_order(block)
        rest = [Step(**s) for s in parent["path"][0].as_py()]
        proofs, versions, roots = [], [], []
        for i, (node, now) in enumerate(zip(block["node"].to_pylist(), block["found"].to_pylist())):
            path = path_in_block(runs, i) + rest
            ancestors = copy_ancestors(now, path)
            proofs.append(digest("".join(left + right for left, right in path)))
            versions.append(ancestors if now != node else None)
            roots.append(ancestors[-1] if ancestors else now)
        same = lambda name: pa.array([parent[name][0].as_py()] * block.num_rows, pa.string())
        return pa.table({"key": block["key"], "tree": block["tree"], "leaf": block["node"], "subroot": same("subroot"), "root": same("root"),
                         "proof_sha256": proofs, "copied": pa.array(versions, pa.list_(pa.string())), "folded_root": roots})

    schema = _schema(leaves, ("key", "tree"), "leaf string, subroot string, root string, proof_sha256 string, copied array<string>, folded_root string")
    return _beside(leaves, above, prove, schema).select(F.col("key").alias(order), F.col("tree.name").alias(group), "leaf", "subroot", "root", "proof_sha256", "copied", "folded_root")
