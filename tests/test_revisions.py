"""Revised figures in the stored roll-up: any order and grouping gives what a new roll-up gives. Figures are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from terrastat.operators.hierarchy import rollup_hierarchy
from terrastat.plans import population, revisions
from terrastat.sources import store

from tests.conftest import data_dir

CODES = "munic_co long, micro_co long, meso_co long, imed_co long, inter_co long, uf_co long"


@pytest.fixture
def register(spark):
    return spark.createDataFrame([(m, m // 2, m // 4, m // 3, m // 6, m // 8) for m in range(24)], CODES)


def rollup(spark, register, figures):
    facts = spark.createDataFrame(list(figures.items()), "munic_co long, pop long").join(register, "munic_co")
    return rollup_hierarchy(facts, population.unit_levels(), [], "pop", leaf_level="municipality")


def state(df):
    return {(r.level, r.unit_code): r["pop"] for r in df.collect()}


def test_deliveries_in_any_order_equal_a_new_rollup(spark, register, tmp_path):
    draw = random.Random(6)
    before = {m: draw.choice([None, 0, 5, 700]) for m in range(20)}  # four have no row at all
    news = {m: draw.choice([0, 5, 9, 10 ** 10]) for m in draw.sample(range(24), 15)}
    want = state(rollup(spark, register, before | news))
    for run in range(3):
        table, order = f"{tmp_path}/{run}", draw.sample(sorted(news), len(news))
        first = revisions.start_revisions(rollup(spark, register, before), table)
        for part in (order[:4], order[2:11], order[:4], order[9:], []):
            rows = [(m, news[m]) for m in part] * 2 + [(999, 7), (1, None)]
            last = revisions.apply_revisions(spark, table, spark.createDataFrame(rows, "munic_co long, pop long"), register)
        assert state(last) == want
        changed = sum(before.get(m) != pop for m, pop in news.items())
        country = last.where("level = 'country'").first()
        assert country.n_revised == changed and country.pop_before == sum(filter(None, before.values()))
        assert last.where("level = 'municipality' and n_revised > 1").count() == 0
        assert first.agg(F.sum("n_revised")).first()[0] == 0


def test_a_stopped_delivery_is_neither_lost_nor_repeated(spark, register, tmp_path, monkeypatch):
    table, news = str(tmp_path / "t"), spark.createDataFrame([(3, 50)], "munic_co long, pop long")
    revisions.start_revisions(rollup(spark, register, {3: 10, 4: 1}), table)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(store, "write_files", stop)
        with pytest.raises(RuntimeError):
            revisions.apply_revisions(spark, table, news, register)
    for _ in range(2):
        found = state(revisions.apply_revisions(spark, table, news, register))
        assert found["municipality", 3] == 50 and found["country", 1] == 51


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_extract_by_residence_revises_the_latest_census(spark, folder):
    first = revisions.population_revisions_apply(spark, data_dir(folder))
    again = revisions.population_revisions_apply(spark, data_dir(folder))
    assert first.exceptAll(again).count() == again.exceptAll(first).count() == 0
    codes = population.register_codes(spark, data_dir(folder))
    old = population.municipal_series(spark, data_dir(folder)).where("ano = 2022").select(F.col("code").alias("munic_co"), "pop")
    new = spark.read.parquet(f"{data_dir(folder)}/residence_latest.parquet").groupBy(F.col("code").alias("munic_co")).agg(F.max("total2022").alias("new"))
    facts = old.join(new, "munic_co", "full").select("munic_co", F.coalesce("new", "pop").alias("pop")).join(codes, "munic_co")
    assert state(again) == state(rollup_hierarchy(facts, population.unit_levels(), [], "pop", leaf_level="municipality"))
