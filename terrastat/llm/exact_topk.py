"""Exact top-k search by inner product over an impact-ordered index.

Each block of rows keeps, for every dimension, its rows ordered by component
and cut into segments. A query takes the segments of all dimensions by
falling impact (its weight times the quantised component) and adds the
impacts to the scores of their rows. It stops once the rows that can still be
among the best, by what the unread segments may add, are few enough; these
are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from terrastat.llm.workers import share_package
from terrastat.sources.tables import read_table

BLOCK_ROWS = 16_384
QUERY_ROWS = 256
SEGMENTS = 16
CHECK_EVERY = 96  # segments read between two attempts at a proof


class ImpactIndex:
    """Rows of integer vectors, ordered by impact in every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        cuts = np.linspace(0, len(ids), min(SEGMENTS, len(ids)) + 1).astype(int)
        self.cuts = cuts
        ordered = np.take_along_axis(vectors.T, self.order, axis=1)
        self.low, self.high = ordered[:, cuts[:-1]], ordered[:, cuts[1:] - 1]

    def search(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but those with the query's id; ties go to smaller ids."""
        weight = query[:, None]
        # Impacts count from the least that a dimension can add, so none is negative.
        floor = np.where(weight >= 0, weight * self.low[:, :1], weight * self.high[:, -1:])
        least = np.where(weight >= 0, weight * self.low, weight * self.high) - floor
        most = np.where(weight >= 0, weight * self.high, weight * self.low) - floor
        segments = least.shape[1]
        turns = np.argsort(-most, axis=None, kind="stable")
        unread, slack = most.max(axis=1), np.zeros(len(query), dtype=np.int64)
        left = np.full(len(query), segments)
        scores = np.zeros(len(self.ids), dtype=np.int64)
        others = np.flatnonzero(self.ids != query_id)
        possible = others
        few = max(4 * k, len(self.ids) // 64)
        for turn, flat in enumerate(turns.tolist(), 1):
            dimension, segment = divmod(flat, segments)
            scores[self.order[dimension, self.cuts[segment]:self.cuts[segment + 1]]] += least[dimension, segment]
            slack[dimension] = max(slack[dimension], most[dimension, segment] - least[dimension, segment])
            left[dimension] -= 1
            # Segments of a dimension come by falling impact, so the next one bounds the rest.
            unread[dimension] = most[dimension, left[dimension] - 1 if query[dimension] >= 0 else -left[dimension]] if left[dimension] else 0
            if turn % CHECK_EVERY == 0 or turn == len(turns):
                if len(others) > k:
                    reached = scores[others]
                    bar = np.partition(reached, len(others) - k)[len(others) - k]
                    possible = others[reached + np.maximum(unread, slack).sum() >= bar]
                if len(possible) <= few:
                    break
        exact = self.vectors[possible] @ query
        best = np.lexsort((self.ids[possible], -exact))[:k]
        return self.ids[possible][best], exact[best]


def _packed(df: DataFrame, rows: int, name: str) -> DataFrame:
    """Blocks of up to ``rows`` rows (id, vector), each as two binary columns."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []

        def block() -> pa.RecordBatch:
            columns = [pa.array([np.array(ids, dtype=np.int64).tobytes()], pa.binary()),
                       pa.array([np.array(vectors, dtype=np.int64).tobytes()], pa.binary())]
            return pa.RecordBatch.from_arrays(columns, names=[f"{name}_ids", f"{name}_vectors"])

        for batch in batches:
            for row_id, vector in zip(batch.column("id").to_pylist(), batch.column("vector"), strict=True):
                ids.append(row_id)
                vectors.append(vector.values.to_numpy(zero_copy_only=False))
                if len(ids) == rows:
                    yield block()
                    ids, vectors = [], []
        if ids:
            yield block()

    return df.mapInArrow(pack, f"{name}_ids binary, {name}_vectors binary")


def top_inner_products(df: DataFrame, is_query: Column, k: int = 10, scale: int = 1024,
                       key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, key, score): the k rows with the largest inner product for each query row.

    Components count as floor(scale * x), x in double precision. Vectors that
    are null, empty or hold null or non-finite components take no part, nor do
    rows without key; rows with the query's own key are no candidates. Ties go
    to the smaller key. Vectors of different lengths are searched apart. Query
    rows that repeat a key and vector are one query; if a key has several
    vectors, each has its own k ranks. Every query meets every block of rows
    once; blocks and queries travel packed.
    """
    share_package(df.sparkSession)
    infinity = F.lit(float("inf"))
    rows = (df.where(F.col(key).isNotNull() & (F.size(vector) > 0)
                     & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < infinity)))
            .select(F.col(key).cast("long").alias("id"), is_query.alias("is_query"),
                    F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")))
    found = None
    for size in [r[0] for r in rows.select(F.size("vector")).distinct().collect()]:
        part = rows.where(F.size("vector") == size)
        blocks = _packed(part.select("id", "vector"), BLOCK_ROWS, "row")
        queries = _packed(part.where("is_query").select("id", "vector").distinct(), QUERY_ROWS, "query")

        def search(batches: Iterator[pa.RecordBatch], size: int = size) -> Iterator[pa.RecordBatch]:
            held, index = None, None
            for batch in batches:
                for at in range(batch.num_rows):
                    row_ids, row_vectors, query_ids, query_vectors = (
                        np.frombuffer(batch.column(c)[at].as_buffer(), dtype=np.int64)
                        for c in ("row_ids", "row_vectors", "query_ids", "query_vectors"))
                    if held is None or not np.array_equal(held, row_ids):
                        held, index = row_ids.copy(), ImpactIndex(row_ids.copy(), row_vectors.reshape(-1, size).copy())
                    for query_id, query in zip(query_ids, query_vectors.reshape(-1, size), strict=True):
                        ids, scores = index.search(query_id, query, k)
                        digest = pa.array([xxhash.xxh3_128_digest(query.tobytes())] * len(ids), pa.binary())
                        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), query_id)), digest, pa.array(ids), pa.array(scores)],
                                                         names=["query_id", "query", "id", "score"])

        part = blocks.crossJoin(queries).mapInArrow(search, "query_id long, query binary, id long, score long")
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = df.sparkSession.createDataFrame([], "query_id long, query binary, id long, score long")
    best = Window.partitionBy("query_id", "query").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def nearest_embeddings(spark, data_dir: str) -> DataFrame:
    """The ten best matches among all embeddings for every hundredth id."""
    return top_inner_products(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)
