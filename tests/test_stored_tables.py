"""Tables filled step by step. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from terrastat.operators.upsert import compact_merged, merge_latest, read_merged
from terrastat.sources.export_tables import read_quarantine, read_records
from terrastat.streaming.age_exports import LINES_SCHEMA, run_age_export_stream

NAME = "censos_1970_2010_a.csv"


def land(spark, folder: str, part: int, lines: list[tuple[int, str]]) -> None:
    rows = [(NAME, n, line) for n, line in lines]
    spark.createDataFrame(rows, LINES_SCHEMA).coalesce(1).write.parquet(f"{folder}/part={part}")


def test_stream_with_gaps_late_footer_repeats_and_a_restart(spark, tmp_path):
    landing, out, progress = (f"{tmp_path}/{d}" for d in ("in", "out", "progress"))
    record = "{},A,0 a 4 anos,2000,Homens,5".format
    land(spark, landing, 1, [(9, record(9)), (5, record(5)), (1, "title"), (12, record(12))])
    first = run_age_export_stream(spark, landing, out, progress)
    assert sorted(r.line_no for r in first.collect()) == [5, 9, 12]
    # Line 6 never comes; the footer takes line 12 out again.
    land(spark, landing, 2, [(11, "Fonte: x"), (5, record(5)), (7, "broken"), (8, record(8)), (13, "note")])
    second = run_age_export_stream(spark, landing, out, progress)
    assert sorted(r.line_no for r in second.collect()) == [5, 8, 9]
    assert [r.line_no for r in read_quarantine(spark, out).collect()] == [7]
    assert read_records(spark, out).count() == 3


def test_a_small_merge_adds_little_and_compaction_keeps_the_rows(spark, tmp_path):
    table, keys = f"{tmp_path}/t", ["k", "y"]
    rows = spark.range(1000).select(F.col("id").alias("k"), F.lit(2020).alias("y"), F.lit(1).alias("t"), F.lit("old").alias("v"))
    merge_latest(rows, table, keys, "t", "y")
    files = set(spark.read.parquet(table).inputFiles())
    news = spark.createDataFrame([(1, 2020, 2, "new"), (2, 2020, 0, "older"), (5000, 2021, 1, "added")],
                                 "k bigint, y int, t int, v string")
    merge_latest(news, table, keys, "t", "y")
    stored = spark.read.parquet(table)
    assert files < set(stored.inputFiles()) and stored.count() == 1002
    merged = {(r.k, r.y): r.v for r in read_merged(spark, table, rows.schema, keys, "t").collect()}
    assert len(merged) == 1001 and (merged[1, 2020], merged[2, 2020], merged[5000, 2021]) == ("new", "old", "added")
    compact = compact_merged(spark, table, f"{tmp_path}/compact", rows.schema, keys, "t", "y")
    assert {(r.k, r.y): r.v for r in compact.collect()} == merged
