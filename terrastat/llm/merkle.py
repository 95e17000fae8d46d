"""Merkle manifest of a table: one digest for all rows and a proof for each.

Rows form one tree per group (such as a language), and the groups' roots form
another above them. Eight consecutive nodes make one node of the next level.

A tree is stored in blocks, aligned subtrees of 4,096 leaves. Within a block,
nodes lie in van Emde Boas order: the levels are split at half height, the upper
half comes first, then each lower subtree, all laid out by the same rule. A
node's slot follows from its depth and index alone, both when a block is built
and when siblings are looked up. The roots of the blocks are the leaves of the
next round, until each tree has a single block.
"""

from __future__ import annotations

from functools import lru_cache, reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastat.llm.shingle_join import bounded_broadcast
from terrastat.llm.workers import share_package
from terrastat.operators.numbering import number_rows
from terrastat.session import fresh_folder

RUN = 8
# Levels of a stored block: 4,096 leaves and what stands above them.
BLOCK_LEVELS = 5
# Characters of a digest.
WIDTH = 64


def row_digest(columns: dict[str, Column]) -> Column:
    """Digest of a row's values in the given order: '-' for null, else byte count, colon and value."""
    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, columns.values())), 256)


def tree_size(levels: int) -> int:
    return (RUN ** levels - 1) // (RUN - 1)


def slot_of(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Slots of the nodes ``index`` at ``depth`` (root: 0) of a full tree with so many levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return slot_of(upper, depth, index)
    width = RUN ** (depth - upper)
    lower = levels - upper
    return tree_size(upper) + index // width * tree_size(lower) + slot_of(lower, depth - upper, index % width)


@lru_cache(maxsize=64)
def slots(levels: int, depth: int) -> np.ndarray:
    return slot_of(levels, depth, np.arange(RUN ** depth))


def levels_for(size: int, most: int) -> int:
    """Levels of a block in a tree of ``size`` leaves: ``most`` in larger trees, else as many as it needs."""
    levels = 1
    while levels < most and RUN ** (levels - 1) < size:
        levels += 1
    return levels


def built(leaves: list[bytes], levels: int) -> np.ndarray:
    """All nodes above the leaves, each in its slot; slots without a node stay empty."""
    nodes = np.zeros(tree_size(levels), dtype=f"S{WIDTH}")
    nodes[slots(levels, levels - 1)[:len(leaves)]] = leaves
    count = len(leaves)
    for depth in range(levels - 2, -1, -1):
        below = nodes[slots(levels, depth + 1)[:count]].tobytes()
        count = -(-count // RUN)
        nodes[slots(levels, depth)[:count]] = [
            sha256(below[n * RUN * WIDTH:(n + 1) * RUN * WIDTH]).hexdigest().encode() for n in range(count)]
    return nodes


def siblings(nodes: np.ndarray, levels: int, count: int) -> list[tuple[list[str], list[str]]]:
    """For each leaf, from its own level up: the digests left and right of its ancestor within the run."""
    paths: list[tuple[list[str], list[str]]] = [([], [])]
    for depth in range(1, levels):
        width = -(-count // RUN ** (levels - 1 - depth))
        row = nodes[slots(levels, depth)[:width]].tobytes().decode()
        found = []
        for n in range(width):
            first = n // RUN * RUN
            left, right = paths[n // RUN]
            found.append(([row[first * WIDTH:n * WIDTH], *left], [row[(n + 1) * WIDTH:(first + RUN) * WIDTH], *right]))
        paths = found
    return paths


def build_block(table: pa.Table, most: int) -> pa.Table:
    """One stored block from the leaves of (tree, block)."""
    table = table.sort_by("position")
    size = table.column("size")[0].as_py()
    nodes = built([d.encode() for d in table.column("digest").to_pylist()], levels_for(size, most))
    return pa.table({
        "tree": table.column("tree")[:1], "block": table.column("block")[:1], "size": table.column("size")[:1],
        "root": pa.array([nodes[0].decode()], pa.string()), "nodes": pa.array([nodes.tobytes()], pa.binary())})


def prove_block(leaves: pa.Table, block: pa.Table, most: int) -> pa.Table:
    """The leaves of one block with their siblings, those above the block included."""
    leaves = leaves.sort_by("position")
    nodes = np.frombuffer(block.column("nodes")[0].as_buffer(), dtype=f"S{WIDTH}")
    above = [block.column(side)[0].as_py() for side in ("left", "right")]
    found = siblings(nodes, levels_for(block.column("size")[0].as_py(), most), leaves.num_rows)
    for side, name in enumerate(("left", "right")):
        leaves = leaves.append_column(name, pa.array([path[side] + above[side] for path in found], pa.list_(pa.string())))
    return leaves.append_column("tree_root", pa.array(block.column("tree_root").to_pylist() * leaves.num_rows, pa.string()))


class Forest:
    """Leaves and stored blocks of each round, for trees with leaves (tree, position, size, digest); size is the tree's.

    Every round has one row for each block of the round before.
    """

    def __init__(self, leaves: DataFrame, block_levels: int):
        self.most, self.width = block_levels, RUN ** (block_levels - 1)
        self.rounds = []
        while not (self.rounds and leaves.isEmpty()):
            leaves = self._build(leaves)

    def _build(self, leaves: DataFrame) -> DataFrame:
        most, width = self.most, self.width
        leaves = leaves.withColumn("block", F.expr(f"position div {width}"))
        folder = fresh_folder(leaves.sparkSession, "merkle-blocks")
        (leaves.select("tree", "block", "position", "size", "digest").groupBy("tree", "block")
         .applyInArrow(lambda table: build_block(table, most), "tree long, block long, size long, root string, nodes binary")
         .write.parquet(folder))
        blocks = leaves.sparkSession.read.parquet(folder)
        self.rounds.append((leaves, blocks))
        return blocks.where(F.col("size") > width).select(
            "tree", F.col("block").alias("position"), F.expr(f"(size + {width - 1}) div {width}").alias("size"), F.col("root").alias("digest"))

    def roots(self) -> DataFrame:
        """(tree, root) of every tree."""
        return reduce(DataFrame.unionByName, [blocks.where(F.col("size") <= self.width).select("tree", "root") for _, blocks in self.rounds])

    def proofs(self, above: DataFrame) -> DataFrame:
        """The leaves with left, right and tree_root; ``above`` (tree, left, right) leads on from each tree's root."""
        most, found = self.most, None
        for leaves, blocks in reversed(self.rounds):
            ready = blocks.where(F.col("size") <= self.width).join(above, "tree").withColumn("tree_root", F.col("root"))
            if found is not None:
                higher = found.select("tree", F.col("position").alias("block"), "left", "right", "tree_root")
                ready = ready.unionByName(blocks.where(F.col("size") > self.width).join(higher, ["tree", "block"]).select(ready.columns))
            fields = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema.fields),
                                "left array<string>, right array<string>, tree_root string"])
            found = (leaves.groupBy("tree", "block").cogroup(ready.groupBy("tree", "block"))
                     .applyInArrow(lambda rows, block: prove_block(rows, block, most), fields))
        return found


def prove_rows(df: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``df`` (row_id, group_name, digest, ...) with subroot, root and the siblings ``left`` and ``right`` by level.

    Each group's rows ascend by row_id, null ids first and equal ids by digest.
    Groups are ordered by name, null first. Repeated rows are leaves of their own.
    An empty table gives no rows. All other columns are kept.
    """
    spark = df.sparkSession
    share_package(spark)
    folder = fresh_folder(spark, "merkle-leaves")
    df.write.parquet(folder)
    numbered = number_rows(spark.read.parquet(folder), [F.col("group_name").asc_nulls_first(), F.col("row_id").asc_nulls_first(), F.col("digest")], "place")
    # A tree is named by the place of its first row, which also orders the trees.
    firsts = numbered.groupBy("group_name").agg(F.min("place").alias("tree"), F.count("*").alias("size")).checkpoint()
    known = bounded_broadcast(firsts.withColumnRenamed("group_name", "named"))
    leaves = (numbered.join(known, F.col("group_name").eqNullSafe(F.col("named"))).drop("named")
              .withColumn("position", F.col("place") - F.col("tree")).drop("place"))
    trees = Forest(leaves, block_levels)
    groups = number_rows(trees.roots(), [F.col("tree")], "place").checkpoint()
    crown = Forest(groups.select(F.lit(0).cast("long").alias("tree"), (F.col("place") - 1).alias("position"), F.lit(groups.count()).cast("long").alias("size"),
                                 F.col("root").alias("digest"), F.col("tree").alias("member")), block_levels)
    root = crown.roots().first()
    ends = crown.roots().select("tree", *[F.array().cast("array<string>").alias(side) for side in ("left", "right")])
    above = crown.proofs(ends).select(F.col("member").alias("tree"), "left", "right")
    return (trees.proofs(above).withColumnRenamed("tree_root", "subroot").withColumn("root", F.lit(root and root.root))
            .drop("tree", "position", "size", "block"))


def folded_root(digest: Column) -> Column:
    """The root that a leaf and its siblings ``left`` and ``right`` lead to."""
    steps = F.arrays_zip("left", "right")
    return F.aggregate(steps, digest, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def verify_documents(df: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Check each document's current text against the manifest of the texts as first stored.

    ``df`` has doc_id, source, lang, n_chars, text and current_text. A document
    is verified when the current text, with the siblings of the first one, leads
    to the root. Nulls count as values of their own; further columns are ignored.
    """
    fields = {name: F.col(name) for name in ("doc_id", "source", "lang", "n_chars", "text")}
    rows = df.select(F.col("doc_id").alias("row_id"), F.col("lang").alias("group_name"), row_digest(fields).alias("digest"),
                     row_digest(fields | {"text": F.col("current_text")}).alias("current"))
    path = F.array_join(F.flatten(F.zip_with("left", "right", lambda a, b: F.array(a, b))), "")
    return prove_rows(rows, block_levels).select(
        F.col("row_id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root", F.sha2(path, 256).alias("proof_sha256"),
        folded_root(F.col("current")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
