"""Making this package importable in the Python workers of a cluster."""

from __future__ import annotations

import ctypes
import shutil
import sys
import tempfile
from collections.abc import Callable, Iterator
from functools import wraps
from pathlib import Path

import pyarrow as pa
from pyspark.sql import SparkSession


shared: set[str] = set()
kept: dict[tuple, object] = {}
# Bytes of rows that Spark hands to Python at once. A task holds such a batch several times over, on both sides.
BATCH_CONF, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", "8m"


def keep_latest(make: Callable) -> Callable:
    """Let a process keep the latest result of ``make`` for its next tasks.

    All functions marked so share one place: a worker that goes on to another
    job drops the tables of the last one, and its memory doesn't add up.
    """
    @wraps(make)
    def get(*args):
        key = (make.__module__, make.__qualname__, args)
        if key not in kept:
            kept.clear()
            kept[key] = make(*args)
        return kept[key]

    return get


def return_memory(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Let a task's function give back, at its end, the memory that Arrow and the C library keep in reserve.

    Workers live on between tasks; what each holds back would be missing for the others.
    """
    @wraps(run)
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
        if trim:  # only glibc has it
            trim(0)

    return whole


def small_batches(spark: SparkSession) -> None:
    """Let the session hand whole texts to Python in small batches, unless it has a size of its own."""
    if BATCH_CONF not in spark.conf.getAll:
        spark.conf.set(BATCH_CONF, BATCH_BYTES)


def share_package(spark: SparkSession) -> None:
    """Send the package's code to the executors, once per application.

    Functions that run in tasks can then import it and keep their tables for
    later tasks of the same worker.
    """
    context = spark.sparkContext
    if context.applicationId in shared:
        return
    package = Path(__file__).resolve().parents[1]
    archive = shutil.make_archive(f"{tempfile.mkdtemp(prefix='terrastat-package-')}/{package.name}", "zip",
                                  package.parent, package.name)
    context.addPyFile(archive)
    shared.add(context.applicationId)

