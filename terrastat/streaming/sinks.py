"""Running a stream over everything that has arrived."""

from __future__ import annotations


def run_available(stream_writer, spark, shuffle_partitions: int | None = None) -> None:
    """Process everything available now, in as many micro-batches as the
    source allows, and wait for the end.

    ``shuffle_partitions`` (default: the cluster's parallelism) is the number
    of partitions that a micro-batch shuffles into.
    """
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(shuffle_partitions or spark.sparkContext.defaultParallelism))
    try:
        query = stream_writer.trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        spark.conf.set(key, previous)
    if query.exception() is not None:
        raise query.exception()
