"""Common borders and the areas grown along them, on made-up shapes and against plain versions."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from terrastat.operators.borders import common_borders, outline_edges
from terrastat.plans import areas, population

from tests.conftest import data_dir
from tests.test_outlines import OUTLINE, outline, square

EDGE = "owner long, x1 double, y1 double, x2 double, y2 double"


def lengths(df):
    return {(r.a, r.b): r.length for r in df.collect()}


def test_outlines_meet_along_parts_of_their_edges(spark):
    slanted = [(0, 10), (10, 20), (0, 20), (0, 10)]
    below = [(2, 12), (8, 18), (8, 12), (2, 12)]  # its long side lies within that of the one above
    shapes = [outline(1, square(0, 0, 10)), outline(1, square(0, 0, 10)), outline(2, square(10, 4, 10)), outline(3, square(10, 14, 2)),
              outline(4, slanted), outline(5, below), outline(6, square(20, -6, 10)), outline(7, square(0, 30, 10), square(4, 34, 2)), outline(8, square(4, 34, 2))]
    found = lengths(common_borders(outline_edges(spark.createDataFrame(shapes, OUTLINE))))
    want = {(1, 2): 6, (2, 3): 2, (4, 5): round(6 * 2 ** 0.5, 6), (7, 8): 8}
    assert found == pytest.approx(want | {(b, a): v for (a, b), v in want.items()})


def test_borders_equal_the_plain_sum_over_all_pairs(spark):
    draw, edges = random.Random(4), []
    for owner in range(60):
        low, size, at = draw.randrange(40), draw.choice([1, 2, 3, 30]), draw.randrange(3)
        edges.append((owner % 25, float(at), float(low), float(at), float(low + size)) if draw.random() < 0.5
                     else (owner % 25, float(low + size), float(at), float(low), float(at)))
    want = defaultdict(float)
    for a, ax1, ay1, ax2, ay2 in edges:
        for b, bx1, by1, bx2, by2 in edges:
            if a != b and ax1 == ax2 == bx1 == bx2:
                want[a, b] += max(0, min(ay2, by2) - max(ay1, by1))
            elif a != b and ay1 == ay2 == by1 == by2:
                want[a, b] += max(0, min(ax1, bx1) - max(ax2, bx2))
    odd = [(1, None, 0.0, 1.0, 0.0), (2, 5.0, 5.0, 5.0, 5.0)]
    assert lengths(common_borders(spark.createDataFrame(edges + odd, EDGE))) == pytest.approx({k: v for k, v in want.items() if v})
    assert lengths(common_borders(spark.createDataFrame([], EDGE))) == {}


def grown(founded, borders):
    """Round by round, as one would by hand."""
    area = {m: m for m, starts in founded.items() if starts}
    while True:
        new = {}
        for m in founded.keys() - area.keys():
            near = [(-length, b) for (a, b), length in borders.items() if a == m and b in area]
            if near:
                new[m] = area[min(near)[1]]
        if not new:
            return {m: area.get(m, m) for m in founded}
        area |= new


def test_areas_grow_as_by_hand(spark):
    draw = random.Random(8)
    founded = {m: draw.choice([True, False, False, False, None]) for m in range(80)}
    borders = {}
    for _ in range(110):
        a, b = draw.sample(range(80), 2)
        borders[a, b] = borders[b, a] = draw.choice([1.0, 2.0, 2.0, 5.0])
    found = areas.grow_areas(spark.createDataFrame(list(founded.items()), "munic_co long, founded boolean"),
                             spark.createDataFrame([(a, b, v) for (a, b), v in borders.items()], "a long, b long, length double"))
    assert {r.munic_co: r.area_co for r in found.collect()} == grown(founded, borders)
    assert found.count() == len(founded)


def test_figures_before_a_split_stay_in_the_area(spark):
    totals = spark.createDataFrame([(1, 1970, 50), (1, 2022, 30), (2, 2022, 25), (2, 1970, None)], "munic_co long, year int, pop long")
    pooled = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "munic_co long, area_co long")
    found = {(r.area_co, r.year): (r.n_munic, r["pop"]) for r in areas.area_series(totals, pooled).collect()}
    assert len(found) == 2 * len(population.ALL_YEARS)
    assert (found[1, 1970], found[1, 1980], found[1, 2022], found[3, 2022]) == ((2, 50), (2, 0), (2, 55), (1, 0))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_areas_add_up_to_the_country(spark, folder):
    series = areas.comparable_areas(spark, data_dir(folder)).groupBy("year").agg(F.sum("pop").alias("pop"))
    country = population.territorial_rollup(spark, data_dir(folder)).where("level = 'country' and sit = 'total'").select("year", "pop")
    assert sorted(map(tuple, series.collect())) == sorted(map(tuple, country.collect()))
