"""Merging revisions into a stored table: the newest row per key wins.

A merge only ever appends: of the incoming rows it stores those that are
newer than every stored revision of their key, and readers pick the newest
one. So a batch costs what it brings, and a merge stopped anywhere loses
nothing that was stored; running it again adds what is missing. Merging is
idempotent and order-free: applying the same rows again, or any split of
them, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from terrastat.operators.dedupe import latest_per_key
from terrastat.sources.store import path_exists, read_stored, write_files

HASH = "row_hash"  # breaks ties between revisions of the same time


def read_merged(spark: SparkSession, path: str, schema: T.StructType, keys: list[str], order_col: str) -> DataFrame:
    """The newest stored row of every key, with the columns of ``schema``."""
    return latest_per_key(read_stored(spark, path, schema), keys, order_col)


def merge_latest(updates: DataFrame, path: str, keys: list[str], order_col: str, partition_col: str) -> None:
    """Upsert ``updates`` into the table at ``path`` (created if absent).

    ``partition_col``, one of the keys, partitions the table; of the stored
    rows only the keys, times and hashes of partitions with updates are read.
    """
    spark = updates.sparkSession
    newest = latest_per_key(updates, keys, order_col).withColumn(HASH, F.xxhash64(*updates.columns))
    if path_exists(spark, path):
        revision = F.struct(order_col, HASH)
        schema = T.StructType(updates.schema.fields + [T.StructField(HASH, T.LongType())])
        stored = (read_stored(spark, path, schema).select(*keys, order_col, HASH)
                  .join(updates.select(partition_col).distinct(), partition_col, "left_semi")
                  .groupBy(*keys).agg(F.max(revision).alias("_stored")))
        newest = (newest.join(stored, keys, "left")
                  .where(F.col("_stored").isNull() | (revision > F.col("_stored")))
                  .select(*newest.columns))
    newest.hint("rebalance", partition_col).write.mode("append").partitionBy(partition_col).parquet(path)


def compact_merged(spark: SparkSession, path: str, target: str, schema: T.StructType, keys: list[str],
                   order_col: str, partition_col: str) -> DataFrame:
    """Write the newest rows alone to ``target``, a new folder to merge into from
    then on. The old table stays as it is, so a stop on the way does no harm."""
    rows = read_merged(spark, path, schema, keys, order_col)
    return write_files(rows.withColumn(HASH, F.xxhash64(*schema.fieldNames())), target, [partition_col])
