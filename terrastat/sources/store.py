"""Stored tables: editions in partitioned Parquet, read-backs and CSV exports."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from terrastat.session import fresh_folder

# A table's folder holds a folder per edition and write, and an empty file for each finished write.
EDITION, RUN, POINTERS = "edition", "run", "_published"
# Whether Spark deletes shuffle files when a job ends; otherwise they stay until the driver collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a stored table back with its original column types and order.

    Partition columns come back with the declared types instead of
    inferred ones, and in their original position.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def write_files(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table to a new folder and return it as read back from storage."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(path)
    else:
        df.write.parquet(path)
    return read_stored(df.sparkSession, path, df.schema)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Gives a function (table, purpose) that stores a table and returns it as read back.

    The tables that it stored are deleted at the end. Until then the disk holds
    the shuffle files of one job at a time, as each job's go when it ends.
    """
    folders: list[str] = []

    def store(df: DataFrame, purpose: str) -> DataFrame:
        folders.append(fresh_folder(spark, purpose))
        df.write.parquet(folders[-1])
        return spark.read.parquet(folders[-1])

    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield store
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
        for folder in folders:
            files, path = _file_system(spark, folder)
            files.delete(path, True)


# ---------------------------------------------------------------- editions

@dataclass(frozen=True, order=True)
class Publication:
    """One finished write of a table: the ``number``-th, of the edition ``edition``, in ``folder``."""

    number: int
    folder: str
    edition: str


def publications(spark: SparkSession, path: str) -> list[Publication]:
    """All finished writes of the table at ``path``, the newest last."""
    files, hpath = _file_system(spark, f"{path}/{POINTERS}")
    found = []
    for status in files.listStatus(hpath) if files.exists(hpath) else ():
        number, edition, run = status.getPath().getName().split(",")
        found.append(Publication(int(number), f"{path}/{EDITION}={edition}/{RUN}={run}", unquote(edition)))
    return sorted(found)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, edition: str = "latest") -> DataFrame:
    """Publish ``df`` as the current content of the table at ``path`` and return it as read back.

    Every write gets a folder of its own. An empty file that names the folder is
    written last, so a write stopped on the way changes nothing, and results read
    from earlier writes stay readable. Writing an edition again replaces that
    edition alone. Folders no longer in use stay until their owner deletes what
    ``superseded`` lists.
    """
    spark, run, name = df.sparkSession, uuid.uuid4().hex, quote(edition, safe=" ").replace(",", "%2C")
    table = write_files(df, f"{path}/{EDITION}={name}/{RUN}={run}", partition_by)
    number = max((p.number for p in publications(spark, path)), default=0) + 1
    files, pointer = _file_system(spark, f"{path}/{POINTERS}/{number:09d},{name},{run}")
    files.create(pointer).close()
    return table


def read_current(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path`` as last published; no rows if it never was."""
    found = publications(spark, path)
    return read_stored(spark, found[-1].folder, schema) if found else spark.createDataFrame([], schema)


def current_editions(spark: SparkSession, path: str) -> dict[str, str]:
    """The folder of every edition's last write."""
    return {p.edition: p.folder for p in publications(spark, path)}


def read_editions(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows of all editions, with the name of each in the column ``edition``."""
    whole = StructType([*schema.fields, StructField(EDITION, StringType())])
    folders = current_editions(spark, path).values()
    if not folders:
        return spark.createDataFrame([], whole)
    return (spark.read.schema(StructType([*whole.fields, StructField(RUN, StringType())]))
            .option("basePath", path).parquet(*folders).select(*whole.fieldNames()))


def superseded(spark: SparkSession, path: str) -> list[str]:
    """Folders of earlier writes that no edition uses any more."""
    used = set(current_editions(spark, path).values())
    return [p.folder for p in publications(spark, path) if p.folder not in used]


# ---------------------------------------------------------------- partitions, exports, files

def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df`` (others are kept).

    The rebalance hint lets adaptive execution write few files per
    partition while splitting a partition that holds a large share of rows.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def export_csv(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Export as CSV with a header, optionally one folder per key value."""
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("header", True)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.csv(path)


def _file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and ``path`` as it knows it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    files, hpath = _file_system(spark, path)
    return files.exists(hpath)
