"""Near-duplicate embeddings by spherical k-means cells.

Vectors are assigned to the nearest of some centroids. A vector close to the
border between two cells also visits the other one, as near as two linked
vectors can make necessary: so every link is found, whatever the centroids.
Within a cell, blocks of rows are compared by matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrastat.llm.components import connected_components
from terrastat.llm.workers import share_package
from terrastat.sources.tables import read_table

CELL_ROWS = 4096  # vectors a cell should have
BLOCK_ROWS = 2048  # vectors of a cell compared at once
SAMPLE = 20_000  # vectors that the centroids are fitted on; a cell has ten of them at least
MATCHED = "id long, n_links long, near long"


def usable(vector: str) -> Column:
    """Whether a vector has a direction: finite components, not all 0."""
    infinity = F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinity))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def stacked(column: pa.Array, size: int) -> np.ndarray:
    """Rows of a list column as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def spherical_centroids(sample: np.ndarray, cells: int, turns: int = 10) -> np.ndarray:
    """Unit centroids of a sample of unit vectors."""
    centroids = sample[np.linspace(0, len(sample) - 1, cells).astype(int)]
    for _ in range(turns):
        nearest = (sample @ centroids.T).argmax(axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        sizes = np.linalg.norm(sums, axis=1)
        centroids = np.where(sizes[:, None] > 1e-9, sums / np.maximum(sizes, 1e-9)[:, None], centroids)
    return np.unique(centroids, axis=0)


def visited_cells(vectors: np.ndarray, centroids: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest cell of each unit vector, and a matrix of all cells that it has to visit.

    Of two linked vectors in different cells, one is at most half their
    distance from the plane between the centroids, so it visits the other's.
    """
    closeness = vectors @ centroids.T
    home = closeness.argmax(axis=1)
    apart = np.linalg.norm(centroids[:, None] - centroids[None], axis=2)
    reach = np.sqrt(2 - 2 * cosine) / 2 + 1e-9
    return home, closeness[np.arange(len(home)), home][:, None] - closeness <= reach * apart[home]


def compare_blocks(table: pa.Table, size: int, cells: int, cosine: float) -> pa.Table:
    """Links between the rows of two blocks of one cell, or within one block.

    Each linked row comes with the number of vectors linked to it here and the
    smallest id that it reaches here.
    """
    cell, first, second = (table.column(c)[0].as_py() for c in ("cell", "first", "second"))
    ids, copies, home, block = (table.column(c).to_numpy() for c in ("id", "copies", "home", "block"))
    vectors = unit_rows(stacked(table.column("vector").combine_chunks(), size))
    visits = np.zeros((len(ids), cells), dtype=bool)
    lists = table.column("visits").combine_chunks()
    visits[np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy()), lists.flatten().to_numpy()] = True
    x, y = np.flatnonzero(block == first), np.flatnonzero(block == second)
    i, j = np.nonzero(vectors[x] @ vectors[y].T >= cosine)
    i, j = x[i], y[j]
    at_home = (home[i] == cell) | (home[j] == cell)
    # A pair that meets in two cells counts in the smaller one.
    elsewhere = ((home[i] == cell) & (home[j] < cell) & visits[i, home[j]]
                 | (home[j] == cell) & (home[i] < cell) & visits[j, home[i]])
    chosen = at_home & ~elsewhere & ((first != second) | (i < j))
    i, j = i[chosen], j[chosen]
    links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
    near, before = ids.copy(), None
    while before is None or (near != before).any():
        before = near.copy()
        np.minimum.at(near, i, before[j])
        np.minimum.at(near, j, before[i])
    linked = np.flatnonzero(links)
    return pa.table({"id": ids[linked], "n_links": links[linked].astype(np.int64), "near": near[linked]})


def near_duplicates(df: DataFrame, cosine: float = 0.93, key: str = "vec_id", vector: str = "embedding",
                    group: str | None = "label") -> DataFrame:
    """(key, n_links, component_id, kept) for every row.

    Rows link when their cosine, in double precision, is at least ``cosine``
    and their ``group`` is equal and not null (None: all rows are one group).
    Vectors that are null, all 0 or hold null or non-finite components link
    with nothing, nor do vectors of different lengths. component_id is the
    smallest key reachable by links; kept marks the row that has it. Repeated
    rows stay and link with each other. Other columns are ignored.
    """
    spark = df.sparkSession
    share_package(spark)
    rows = df.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"),
                     (F.col(group) if group else F.lit(0)).alias("group"))
    same = ["group", "size", "hash_a", "hash_b"]
    rows = rows.withColumns({
        "size": F.when(F.col("group").isNotNull() & usable("vector"), F.size("vector")),
        "hash_a": F.xxhash64(F.lit(1), "vector"), "hash_b": F.xxhash64(F.lit(2), "vector")})
    # One row stands for all equal vectors of a group.
    distinct = (rows.where("size is not null and id is not null").groupBy(*same)
                .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
                .checkpoint())
    found, sizes = None, [r["size"] for r in distinct.select("size").distinct().collect()]
    for size in sizes:
        part = _matches(distinct.where(F.col("size") == size), size, cosine)
        found = part if found is None else found.unionByName(part)
    found = (found if found is not None else spark.createDataFrame([], MATCHED)).checkpoint()
    components = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    result = (distinct.select(*same, "id", "copies")
              .join(found.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left")
              .join(components, "id", "left")
              .select(*same, (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component")))
    return (rows.drop("vector").join(result, same, "left")
            .select(F.col("id").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True))))


def _matches(distinct: DataFrame, size: int, cosine: float) -> DataFrame:
    """Links among distinct vectors of one length, summed up by row and block."""
    cells = max(1, min(-(-distinct.count() // CELL_ROWS), SAMPLE // 10))
    sample = distinct.orderBy("hash_a", "hash_b").limit(SAMPLE if cells > 1 else 1).select("vector").toArrow()
    centroids = spherical_centroids(unit_rows(stacked(sample.column("vector").combine_chunks(), size)), cells)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, visits = visited_cells(unit_rows(stacked(batch.column("vector"), size)), centroids, cosine)
            lists = pa.array([np.flatnonzero(row).astype(np.int32) for row in visits], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(home.astype(np.int32)), lists],
                                             names=[*batch.schema.names, "home", "visits"])

    columns = distinct.select("group", "id", "copies", "vector")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema) + ", home int, visits array<int>"
    placed = columns.mapInArrow(assign, schema).checkpoint().withColumn("cell", F.explode("visits"))
    blocks = placed.groupBy("group", "cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    pairs = (placed.join(blocks, ["group", "cell"]).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"first": F.least("block", "other"), "second": F.greatest("block", "other")}).drop("other", "blocks"))
    count = len(centroids)
    return (pairs.groupBy("group", "cell", "first", "second")
            .applyInArrow(lambda table: compare_blocks(table, size, count, cosine), MATCHED))


def embedding_near_duplicates(spark, data_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings with equal labels."""
    return near_duplicates(read_table(spark, data_dir, "embeddings"))
