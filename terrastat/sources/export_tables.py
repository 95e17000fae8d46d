"""Stored age-sex exports: records, quarantined lines and footer positions.

Each load (a batch run or a micro-batch) writes partitions of its own, so
repeating a load replaces only what it wrote itself. Lines may come in any
order: readers leave out rows at or past the first footer of their file that
any load has seen, and count a line that several loads brought once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from terrastat.sources.framed_text import (QUARANTINE_SCHEMA, RECORD_SCHEMA, classify_files, first_footers,
                                           export_records)
from terrastat.sources.store import overwrite_partitions, path_exists, read_stored

RECORDS, QUARANTINE, FOOTERS = "age_records", "age_quarantine", "age_footers"


def store_exports(lines: DataFrame, out: str, load: str) -> None:
    """Parse the lines and store them as the load named ``load``."""
    records, quarantine = export_records(lines)
    for rows, table, parts in [(first_footers(classify_files(lines)), FOOTERS, []),
                               (records, RECORDS, ["kind", "file_name"]),
                               (quarantine, QUARANTINE, ["file_name"])]:
        overwrite_partitions(rows.withColumn("load", F.lit(load)), f"{out}/{table}", [*parts, "load"])


def _read(spark: SparkSession, out: str, table: str, ddl: str) -> DataFrame:
    schema = T.DataType.fromDDL(ddl)
    if not path_exists(spark, f"{out}/{table}"):
        return spark.createDataFrame([], schema)
    footers = (spark.read.schema("file_name string, footer int").parquet(f"{out}/{FOOTERS}")
               .groupBy("file_name").agg(F.min("footer").alias("footer")))
    return (read_stored(spark, f"{out}/{table}", schema).join(footers, "file_name", "left")
            .where(F.col("footer").isNull() | (F.col("line_no") < F.col("footer")))
            .select(*schema.fieldNames()).dropDuplicates(["file_name", "line_no"]))


def read_records(spark: SparkSession, out: str) -> DataFrame:
    return _read(spark, out, RECORDS, RECORD_SCHEMA)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return _read(spark, out, QUARANTINE, QUARANTINE_SCHEMA)
