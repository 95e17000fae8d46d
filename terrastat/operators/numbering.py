"""Consecutive row numbers and per-group ranks without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Here the rows are range-partitioned and sorted by the order key
(``orderBy``), each partition numbers its rows locally, and the row count
of each partition (one number per partition) gives the next partitions
their starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from terrastat.session import checkpoint_root


def number_rows(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add ``name`` = 1..n following ``order`` (which should be total)."""
    spark = df.sparkSession
    checkpoint_root(spark)
    tagged = (df.orderBy(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id()))
    # Cut the lineage so both uses below see the same partitioning.
    tagged = tagged.checkpoint(eager=True)
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    # One count per partition: metadata-sized, so the running offsets are
    # computed on the driver and broadcast back.
    counts = sorted((r["_pid"], r["_n"]) for r in
                    tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")).collect())
    offsets, start = [], 0
    for pid, n in counts:
        offsets.append((pid, start))
        start += n
    offset_df = spark.createDataFrame(offsets, "_pid int, _offset bigint")
    return (tagged.join(F.broadcast(offset_df), "_pid")
                  .withColumn(name, F.col("_offset") + local + 1)
                  .drop("_pid", "_mid", "_offset"))


def rank_within(df: DataFrame, groups: list[str], order: list[Column],
                name: str = "rank") -> DataFrame:
    """Add ``name`` = 1..n within each group following ``order``.

    A global numbering over (groups, order) minus each group's first
    position; a group holding a large share of the rows is still spread
    over many tasks.
    """
    numbered = number_rows(df, [F.col(g).asc_nulls_last() for g in groups] + order, "_pos")
    firsts = numbered.groupBy(*groups).agg(F.min("_pos").alias("_first")).select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], "_first")
    cond = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]
    joined = numbered.join(firsts, cond, "inner")
    return joined.select(
        *df.columns, (F.col("_pos") - F.col("_first") + 1).cast("int").alias(name))
