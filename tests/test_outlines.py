"""Points in outlines, on small made-up shapes and against a plain ray test."""

from __future__ import annotations

import random
import struct

from pyspark.sql import functions as F

from terrastat.operators.outlines import owners_at
from terrastat.plans import spatial
from terrastat.plans.spatial_sql import DENSITY_BY_MUNICIPALITY_SQL

from tests.conftest import assert_same, data_dir

OUTLINE = "owner long, wkb binary, xmin double, ymin double, xmax double, ymax double"


def polygon(*rings, order="<") -> bytearray:
    body = struct.pack(order + "BII", order == "<", 3, len(rings))
    return bytearray(body + b"".join(struct.pack(order + "I", len(r)) + b"".join(struct.pack(order + "2d", *p) for p in r) for r in rings))


def outline(owner, *rings, wkb=None):
    xs, ys = zip(*(p for ring in rings for p in ring))
    return owner, wkb or polygon(*rings), float(min(xs)), float(min(ys)), float(max(xs)), float(max(ys))


def square(x, y, size):
    return [(x, y), (x + size, y), (x + size, y + size), (x, y + size), (x, y)]


def located(spark, points, outlines):
    rows = spark.createDataFrame([(None if p is None else float(p[0]), None if p is None else float(p[1]), n) for n, p in enumerate(points)],
                                 "x double, y double, n int")
    found = owners_at(rows, spark.createDataFrame(outlines, OUTLINE)).collect()
    assert len(found) == len(points)
    return {points[r.n]: r.owner for r in found}


def test_edges_holes_parts_and_overlaps(spark):
    ring, hole = square(0, 0, 10), square(4, 4, 2)
    parts = [polygon(square(20, 0, 2)), polygon(square(30, 0, 2), order=">")]
    both = bytearray(struct.pack("<BII", 1, 6, 2) + b"".join(parts))
    outlines = [outline(7, ring, hole), outline(7, ring, hole), outline(5, square(8, 8, 4)), outline(9, square(20, 0, 2), square(30, 0, 2), wkb=both),
                outline(3, square(4.5, 4.5, 1)), outline(7, square(50, 0, 1))]
    want = {(1, 1): 7, (0, 0): 7, (10, 3): 7, (0, 5): 7, (5, 4): 7, (4, 4): 7, (4.2, 4.2): None, (5, 5): 3, (9, 9): 5, (8, 9): 5, (11, 11): 5,
            (10.5, 1): None, (21, 1): 9, (31, 1): 9, (25, 1): None, (50.5, 0.5): 7, (-1, 0): None, None: None}
    assert located(spark, list(want), outlines) == want


def test_equals_the_plain_ray_test(spark):
    draw, shapes = random.Random(9), []
    for owner in range(12):
        x, y = draw.uniform(0, 20), draw.uniform(0, 20)
        corners = [(x + draw.uniform(-6, 6), y + draw.uniform(-6, 6)) for _ in range(draw.randrange(3, 12))]
        shapes.append([*corners, corners[0]])
    points = [(draw.uniform(-5, 25), draw.uniform(-5, 25)) for _ in range(1500)]

    def inside(p, ring):
        return sum((a[1] > p[1]) != (b[1] > p[1]) and p[0] < a[0] + (p[1] - a[1]) * (b[0] - a[0]) / (b[1] - a[1]) for a, b in zip(ring, ring[1:])) % 2

    want = {p: min((n for n, ring in enumerate(shapes) if inside(p, ring)), default=None) for p in points}
    assert located(spark, points, [outline(n, ring) for n, ring in enumerate(shapes)]) == want


def test_profile_counts_every_cell_once(spark):
    for folder in ("sf0.01", "odd"):
        assert_same(spatial.density_by_municipality(spark, data_dir(folder)), DENSITY_BY_MUNICIPALITY_SQL, data_dir(folder))
        cells = spark.read.parquet(f"{data_dir(folder)}/density_cells.parquet").count()
        assert spatial.density_by_municipality(spark, data_dir(folder)).agg(F.sum("n_cells")).first()[0] == cells


def test_no_outlines(spark):
    assert located(spark, [(1, 1)], []) == {(1, 1): None}
