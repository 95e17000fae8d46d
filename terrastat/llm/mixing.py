"""Mixing sources to target weights by systematic sampling.

Each document of a source is expected equally often. The expected copies are
added up along the source, from its longest to its shortest documents, after
one random start. A document is taken once for every whole number that the sum
passes there. So a source never misses its share by more than its longest
document, and no document is taken more often than its expected copies rounded up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrastat.llm.shingle_join import bounded_broadcast
from terrastat.operators.numbering import number_rows
from terrastat.session import fresh_folder
from terrastat.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Expected copies are counted in parts of this size, so that sums stay exact.
PARTS = 1_000_000_000_000


def source_targets(sizes: DataFrame, weights: list[int], share: float, most: float) -> DataFrame:
    """(source, source_size, target) for ``sizes`` (source, source_size).

    In the order of their names, null last, sources take the weights in turn.
    Together they share ``share`` times the total by weight. No target exceeds
    ``most`` times its source's size; what that leaves over goes to the others by weight.
    """
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.pmod(F.col("turn") - 1, F.lit(len(weights))) + 1).cast("int"))
    rows = (number_rows(sizes, [F.col("source").asc_nulls_last()], "turn")
            .select("source", "source_size", turn.alias("weight"), (F.col("source_size") * most).alias("limit")).checkpoint())
    total = rows.agg(F.sum("source_size")).first()[0] or 0
    # What one unit of weight gets; it only rises as more sources reach their limits.
    level, reached = 0.0, -1
    while True:
        full = F.col("limit") <= F.col("weight") * F.lit(level)
        state = rows.agg(F.count_if(full), F.sum(F.when(full, F.col("limit"))), F.sum(F.when(~full, F.col("weight")))).first()
        if state[0] == reached or not state[2]:
            return rows.select("source", "source_size", F.least(F.col("limit"), F.col("weight") * F.lit(level)).alias("target"))
        reached, level = state[0], (share * total - (state[1] or 0.0)) / state[2]


def crossings(place: Column, rate: Column, start: Column) -> Column:
    """Whole numbers passed at ``place`` (from 0) when each place adds ``rate`` parts to ``start``."""
    def whole(n: Column) -> Column:
        return F.call_function("div", n.cast("decimal(18,0)") * rate.cast("decimal(18,0)") + start, F.lit(PARTS).cast("decimal(18,0)"))

    return whole(place + 1) - whole(place)


def mix_sources(df: DataFrame, weights: list[int], share: float = 1.0, most: float = 2.0, seed: int = 0) -> DataFrame:
    """``df`` (source, text, ...) without text, with size, source_size, target and copies.

    Size is the number of words; a null text has none. Documents without words
    count as members of their source. A source without words is never taken.
    Every row is a document of its own, also if it repeats another. Equal
    tables, seeds and parameters give equal copies; only rows that are equal in
    all columns may trade theirs. Columns named as a result are replaced.
    """
    spark = df.sparkSession
    kept = [c for c in df.columns if c.lower() not in {"text", "source", "size", "source_size", "target", "copies"}]
    folder = fresh_folder(spark, "document-sizes")
    (df.select(*[f"`{c}`" for c in kept], "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
     .write.parquet(folder))
    rows = spark.read.parquet(folder)
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = source_targets(sources.select("source", "source_size"), weights, share, most)
    placed = number_rows(rows, [F.col("source").asc_nulls_last(), F.col("size").desc(), *[F.col(f"`{c}`") for c in kept]], "_place")
    firsts = placed.groupBy("source").agg(F.min("_place").alias("_first"))
    known = (targets.join(firsts.withColumnRenamed("source", "_named"), F.col("source").eqNullSafe(F.col("_named"))).drop("source")
             .withColumn("_rate", F.coalesce(F.floor(F.try_divide("target", "source_size") * PARTS), F.lit(0)))
             .withColumn("_start", F.pmod(F.xxhash64(F.lit(seed), "_named"), F.lit(PARTS))).checkpoint())
    copies = crossings(F.col("_place") - F.col("_first"), F.col("_rate"), F.col("_start"))
    return (placed.join(bounded_broadcast(known), F.col("source").eqNullSafe(F.col("_named")))
            .select(*[f"`{c}`" for c in kept], "source", "size", "source_size", "target", copies.alias("copies")))


def repeated(df: DataFrame) -> DataFrame:
    """Every row of ``df`` as often as its column copies says."""
    return df.withColumn("copies", F.explode(F.array_repeat("copies", F.col("copies").cast("int")))).drop("copies")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, half as large again as the corpus, takes from each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return (mix_sources(docs, weights=[3, 1, 2], share=1.5)
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
