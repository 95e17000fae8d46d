"""Operators against brute-force versions on small made-up tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from terrastat.operators.dedupe import latest_per_key
from terrastat.operators.numbering import number_rows, rank_within
from terrastat.operators.upsert import merge_latest, read_merged
from terrastat.plans.age import redistribute


def test_number_rows_matches_sorting(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["b", "a", None, "c"]), rnd.randint(0, 50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v int, id int").repartition(7)
    order = [F.col("k").asc_nulls_last(), F.col("v").asc(), F.col("id").asc()]
    got = {r.id: r.n for r in number_rows(df, order, "n").collect()}
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[1], r[2]))
    assert got == {r[2]: i + 1 for i, r in enumerate(expected)}


def test_rank_within_matches_per_group_sort(spark):
    rnd = random.Random(5)
    # One hot group holds most rows.
    rows = [(1 if rnd.random() < 0.6 else rnd.randint(2, 6), rnd.random(), i) for i in range(400)]
    df = spark.createDataFrame(rows, "g int, score double, id int").repartition(5)
    got = {r.id: r.rank for r in rank_within(df, ["g"], [F.col("score").desc(), F.col("id")]).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))
        expected.update({r[2]: i + 1 for i, r in enumerate(members)})
    assert got == expected


def test_latest_per_key_keeps_newest(spark):
    rows = [(1, 2020, "2020-01-01", "old"), (1, 2020, "2021-01-01", "new"), (1, 2021, "2020-06-01", "only"),
            (2, 2020, "2019-01-01", "x"), (2, 2020, "2019-01-01", "x")]
    df = spark.createDataFrame(rows, "k int, y int, ts string, v string").withColumn("ts", F.to_timestamp("ts"))
    got = sorted((r.k, r.y, r.v) for r in latest_per_key(df, ["k", "y"], "ts").collect())
    assert got == [(1, 2020, "new"), (1, 2021, "only"), (2, 2020, "x")]


def test_upsert_is_idempotent_and_order_free(spark, tmp_path):
    rnd = random.Random(11)
    rows = [(rnd.randint(1, 40), rnd.choice([2019, 2020]), rnd.randint(0, 10_000), f"v{i}") for i in range(300)]
    df = (spark.createDataFrame(rows, "k bigint, y int, t bigint, v string")
          .withColumn("ts", F.timestamp_seconds("t")).drop("t"))
    expected = sorted(tuple(r) for r in latest_per_key(df, ["k", "y"], "ts").collect())
    one = str(tmp_path / "one")
    merge_latest(df, one, ["k", "y"], "ts", "y")
    merge_latest(df, one, ["k", "y"], "ts", "y")
    assert sorted(tuple(r) for r in read_merged(spark, one, df.schema, ["k", "y"], "ts").collect()) == expected
    # Newest rows first, older ones later: the older ones never win.
    split = str(tmp_path / "split")
    newest = df.orderBy(F.col("ts").desc())
    first = newest.limit(150)
    merge_latest(first, split, ["k", "y"], "ts", "y")
    merge_latest(df.exceptAll(first), split, ["k", "y"], "ts", "y")
    assert sorted(tuple(r) for r in read_merged(spark, split, df.schema, ["k", "y"], "ts").collect()) == expected


@pytest.mark.parametrize("groups", [
    [("0-4", 30), ("5-9", 70), ("Idade ignorada", 10)],
    [("0-4", 30), ("5-9", 70)],
    [("0-4", 0), ("5-9", 0), ("Idade ignorada", 4)],
])
def test_redistribution_cases(spark, groups):
    df = spark.createDataFrame([(1, 1991, "Homens", g, p) for g, p in groups],
                               "munic_co bigint, ano int, sex string, grid string, pop bigint")
    got = {r.grid: r.pop for r in redistribute(df).collect()}
    known = {g: p for g, p in groups if g != "Idade ignorada"}
    unknown = sum(p for g, p in groups if g == "Idade ignorada")
    total = sum(known.values())
    if total > 0:
        assert got == pytest.approx({g: p + unknown * p / total for g, p in known.items()})
        assert sum(got.values()) == pytest.approx(total + unknown)
    else:
        assert got == {g: float(p) for g, p in known.items()}
    assert "Idade ignorada" not in got
