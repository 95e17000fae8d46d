"""Numbered lines of a folder of text files.

Spark divides large files into blocks that are read apart. Each block numbers
its own lines; the line counts of the blocks before it, one number per block,
give the line's place in the file. No file passes through a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from terrastat.session import fresh_folder


def numbered_lines(spark: SparkSession, folder: str, skip: DataFrame | None = None) -> DataFrame:
    """(file_name, line_no, line) of every file in ``folder`` but those in ``skip`` (file_name); line_no counts from 1.

    Files are UTF-8. Only a line feed ends a line, and one at the end of a file
    begins no further line. An empty file has no lines.
    """
    # Spark gives names as in a URI, where a plus sign stands for itself.
    name = F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B")))
    raw = (spark.read.option("lineSep", "\n").text(folder)
           .select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                   F.monotonically_increasing_id().alias("place"), F.col("value").alias("line")))
    if skip is not None:
        raw = raw.join(skip, "file_name", "left_anti")
    # Stored once, so that places are the same wherever the lines are used.
    stored = fresh_folder(spark, "text-lines")
    raw.write.parquet(stored)
    lines = spark.read.parquet(stored)
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (lines.groupBy("file_name", "block").agg(F.min("place").alias("first"), F.count("*").alias("lines"))
              .select("file_name", "block", (F.coalesce(F.sum("lines").over(before), F.lit(0)) - F.col("first")).alias("shift")))
    return (lines.join(blocks, ["file_name", "block"])
            .select("file_name", (F.col("place") + F.col("shift") + 1).cast("int").alias("line_no"), "line"))
