"""Connected components of links between rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrastat.llm.workers import share_package
from terrastat.session import checkpoint_root

# Links of a node with very many neighbours are joined in this many parts.
PARTS = 16


def _least_neighbour(links: DataFrame) -> DataFrame:
    """(node, other, least) for links (node, other), where least is the node's smallest neighbour or itself."""
    least = (links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("least"))
             .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))))
    return links.withColumn("part", F.pmod(F.hash("other"), F.lit(PARTS)).cast("int")).join(least, ["node", "part"])


def united(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links of one partition replaced by links to the smallest id they reach there."""
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while root.setdefault(node, node) != node:
            root[node] = root[root[node]]
            node = root[node]
        return node

    for batch in batches:
        for ends in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            low, high = sorted(map(find, ends))
            root[high] = low
    nodes = list(root)
    yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(map(find, nodes), pa.int64())], names=["node", "other"])


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b); component is the smallest id reachable.

    Each partition first unites its own links. Then two steps alternate until nothing changes: every node's larger neighbours
    move to its smallest neighbour, then its smaller ones do. The number of
    links never grows and each round cuts distances by a constant factor. Each
    round is checkpointed. Links with a null end or to the row itself count for nothing.
    """
    checkpoint_root(links.sparkSession)

    def settled(df: DataFrame) -> DataFrame:
        return df.where("node <> other").distinct().checkpoint()

    share_package(links.sparkSession)
    current = settled(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                      .distinct().mapInArrow(united, "node long, other long"))
    state = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return (current.groupBy("node").agg(F.min("other").alias("component"))
                    .select(F.col("node").alias("id"), "component")
                    .unionByName(current.select(F.col("other").alias("id"), F.col("other").alias("component")).distinct()))
        state = now
        both = current.select(F.inline(F.array(F.struct("node", "other"), F.struct(F.col("other").alias("node"), F.col("node").alias("other")))))
        large = settled(_least_neighbour(both).where("other > node")
                        .select(F.col("other").alias("node"), F.col("least").alias("other")))
        current = settled(_least_neighbour(large).select(F.inline(F.array(
            F.struct(F.col("other").alias("node"), F.col("least").alias("other")), F.struct("node", F.col("least").alias("other"))))))
