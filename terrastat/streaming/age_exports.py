"""Streaming ingest of age-sex export lines.

Lines of export files arrive in any order and batching, with gaps in their
numbers and possibly more than once. Every micro-batch parses and stores its
lines at once, as the batch ingest does. A footer that arrives late takes the
records after it out of the table again, because readers of the table stop
each file at its first footer. No state is kept between micro-batches.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from terrastat.sources.export_tables import read_records, store_exports
from terrastat.streaming.sinks import run_available

LINES_SCHEMA = "file_name string, line_no int, line string"


def run_age_export_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int = 100, shuffle_partitions: int | None = None) -> DataFrame:
    """Ingest every line file available under ``source_dir`` and return the
    records table (shared with the batch ingest)."""
    lines = (spark.readStream.schema(LINES_SCHEMA)
             .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))
    stream = hashlib.sha1(checkpoint_dir.encode("utf-8")).hexdigest()[:10]

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        store_exports(batch, out_dir, f"{stream}-{batch_id}")
        batch.unpersist()

    run_available(lines.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir),
                  spark, shuffle_partitions)
    return read_records(spark, out_dir)
