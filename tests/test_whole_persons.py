"""People of unknown age spread in whole persons, against a plain version. Counts are made up for the tests."""

from __future__ import annotations

import random
import re
from fractions import Fraction

from pyspark.sql import functions as F

from terrastat.plans import age

from tests.conftest import data_dir

GROUPS = ["0-4", "5-9", "10-14", "80+", "sem idade", age.UNKNOWN_AGE]


def plain(counts: dict[str, int]) -> dict[str, int]:
    people, known = counts.get(age.UNKNOWN_AGE, 0), {g: n for g, n in counts.items() if g != age.UNKNOWN_AGE}
    total = sum(known.values())
    if total <= 0:
        return counts
    shares = {g: Fraction(people * n, total) for g, n in known.items()}
    result = {g: n + int(shares[g]) for g, n in known.items()}
    first = sorted(known, key=lambda g: (-(shares[g] % 1), int(m[0]) if (m := re.match(r"\d+", g)) else 999, g.encode()))
    for g in first[:people - sum(map(int, shares.values()))]:
        result[g] += 1
    return result


def test_equals_the_plain_version(spark):
    draw = random.Random(2)
    cases = {n: {g: draw.choice([0, 1, 3, 3, 50, 10 ** 7]) for g in draw.sample(GROUPS, draw.randrange(1, 7))} for n in range(200)}
    rows = [(n, 2000, "Homens", g, p) for n, counts in cases.items() for g, p in counts.items()]
    found = age.spread_unknown_in_persons(spark.createDataFrame(rows, "munic_co long, ano int, sex string, grid string, pop long")).collect()
    assert {(r.munic_co, r.grid): r["pop"] for r in found} == {(n, g): p for n, counts in cases.items() for g, p in plain(counts).items()}


def test_totals_stay(spark):
    for folder in ("sf0.01", "odd"):
        before = age.harmonize(age.records(spark, data_dir(folder))).where("ano < 2022")
        after = age.unknown_age_whole_persons(spark, data_dir(folder))
        sums = [df.groupBy("munic_co", "ano", "sex").agg(F.coalesce(F.sum("pop"), F.lit(0)).cast("long").alias("pop")) for df in (before, after)]
        assert sums[0].exceptAll(sums[1]).count() == sums[1].exceptAll(sums[0]).count() == 0
