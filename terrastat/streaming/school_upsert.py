"""Streaming upsert of school census records.

Records and late revisions arrive in any order.  Each micro-batch is
merged into the stored school-year table with the same appending
merge as the batch job: the newest ``TS_ATUALIZACAO`` per school-year
wins, so an older revision arriving later never replaces a newer row, and
a replayed batch changes nothing.  Records without a key go to a
quarantine table, one partition per micro-batch (replays overwrite it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from terrastat.operators.upsert import merge_latest, read_merged
from terrastat.sources.store import overwrite_partitions, path_exists
from terrastat.streaming.sinks import run_available

KEY = ["CO_ENTIDADE", "NU_ANO_CENSO"]
REVISION = "TS_ATUALIZACAO"


def run_school_stream(spark: SparkSession, source_dir: str, schema, table: str, quarantine_table: str,
                      checkpoint_dir: str, max_files_per_trigger: int = 100,
                      shuffle_partitions: int | None = None) -> DataFrame:
    """Upsert every record file available under ``source_dir`` into ``table``."""
    records = (spark.readStream.schema(schema)
               .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        bad_key = F.col("CO_ENTIDADE").isNull() | F.col("NU_ANO_CENSO").isNull()
        rejected = batch.where(bad_key)
        if not rejected.isEmpty():
            overwrite_partitions(rejected.withColumn("micro_batch", F.lit(batch_id)), quarantine_table,
                                 ["micro_batch"])
        good = batch.where(~bad_key)
        if not good.isEmpty():
            merge_latest(good, table, KEY, REVISION, "NU_ANO_CENSO")
        batch.unpersist()

    run_available(records.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint_dir),
                  spark, shuffle_partitions)
    if not path_exists(spark, table):  # no keyed record has arrived yet
        return spark.createDataFrame([], schema)
    return read_merged(spark, table, schema, KEY, REVISION)
