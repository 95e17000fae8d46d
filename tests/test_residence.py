"""Urban and rural people fitted to published state figures. Figures are made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from terrastat.plans import residence

from tests.conftest import data_dir

MUNICIPAL, PUBLISHED = "code long, year int, total long, urb long, rur long", "code long, year int, urb long, rur long"


def fitted(spark, municipal, published):
    found = residence.fit_residence(spark.createDataFrame(municipal, MUNICIPAL), spark.createDataFrame(published, PUBLISHED)).collect()
    return {(r.munic_co, r.year): (r.urb, r.rur, r.fitted) for r in found}


def test_sums_stand_as_published(spark):
    draw, municipal, published = random.Random(3), [], []
    for state in range(1, 40):
        published.append((state, 2000, draw.choice([1, 300, 10 ** 6, 10 ** 8]), draw.choice([1, 300, 10 ** 6])))
        for n in range(draw.choice([1, 3, 40])):
            parts = draw.choice([(None, 5), (0, 0), (draw.randrange(1, 10 ** draw.randrange(1, 8)), draw.randrange(1, 10 ** 4)), (7, -1)])
            municipal.append((state * 100000 + n, 2000, draw.randrange(1, 10 ** 6), *parts))
    found = fitted(spark, municipal, published)
    assert len(found) == len(municipal) and all(row[2] for row in found.values())
    for state, year, urban, rural in published:
        rows = [row for (code, _), row in found.items() if code // 100000 == state]
        assert sum(r[0] for r in rows) == pytest.approx(sum(r[0] + r[1] for r in rows) * urban / (urban + rural), rel=1e-9)
    factor = {}  # one for each state, whoever it is taken from
    for code, _, total, u, r in municipal:
        if min(u or 0, r) > 0:
            urban, rural, _ = found[code, 2000]
            f = factor.setdefault(code // 100000, urban / rural * r / u)
            assert urban == pytest.approx(total * f * u / (f * u + r), rel=1e-6)


def test_zeros_gaps_and_figures_that_cannot_be_met(spark):
    municipal = [(100001, 2000, 100, 0, 9), (100002, 2000, 100, 9, 0), (100003, 2000, 100, 1, 1), (100004, 2000, None, 1, 1), (100005, 2000, -5, 1, 1),
                 (200001, 2000, 100, 0, 9), (200002, 2000, 100, 3, 1),  # all are to be urban, but one has no urban part
                 (300001, 2000, 100, 3, 1), (300002, 2000, 100, None, 1), (400001, 2000, 80, None, None), (500001, 2000, 10, 5, 0), (600001, 2000, 10, 5, 5)]
    found = fitted(spark, municipal, [(1, 2000, 5, 4), (2, 2000, 9, 0), (3, 2000, None, 4), (4, 2000, 3, 1), (5, 2000, 8, 0), (6, 2000, 0, 0)])
    assert found.pop((100003, 2000)) == pytest.approx((200 / 3, 100 / 3, True))
    assert found.pop((400001, 2000)) == pytest.approx((60, 20, True))
    assert found == {(100001, 2000): (0, 100, True), (100002, 2000): (100, 0, True), (200001, 2000): (0, 100, False), (200002, 2000): (75, 25, False),
                     (300001, 2000): (75, 25, False), (300002, 2000): (None, None, False), (500001, 2000): (10, 0, True), (600001, 2000): (5, 5, False)}
    assert fitted(spark, [], []) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_series_keeps_every_total(spark, folder):
    series = residence.residence_series_fitted(spark, data_dir(folder))
    totals = (residence.territorial_rollup(spark, data_dir(folder)).where("level = 'municipality' and sit = 'total' and pop >= 0")
              .select(F.col("unit_code").alias("munic_co"), "year", "pop"))
    joined = series.join(totals, ["munic_co", "year"], "full").where("urb is not null")
    assert series.count() == totals.count() and joined.count() > 0
    assert joined.where("pop is null or abs(urb + rur - pop) > 0.000001 or urb < 0 or rur < -0.000001").count() == 0
