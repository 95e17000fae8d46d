"""Mixing sources: targets, copies and totals on small made-up documents."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from terrastat.llm import mixing


def shared_out(sizes: list[int], weights: list[int], total: float, most: float) -> list[float]:
    """Targets by giving out the total again and again until no source is above its limit."""
    full = set()
    while True:
        rest = total - sum(most * sizes[n] for n in full)
        weight = sum(w for n, w in enumerate(weights) if n not in full)
        targets = [most * s if n in full else rest * weights[n] / weight for n, s in enumerate(sizes)]
        above = {n for n, t in enumerate(targets) if n not in full and t > most * sizes[n]}
        if not above:
            return targets
        full |= above


def test_targets_equal_the_plain_way(spark):
    sizes = [10, 4000, 70, 900, 0, 2500, 33]
    names = ["", "A", "a", "b", "z", "é", None]
    found = mixing.source_targets(spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long"), [3, 1, 2], 1.5, 2.0)
    want = shared_out(sizes, [3, 1, 2, 3, 1, 2, 3], 1.5 * sum(sizes), 2.0)
    got = {r.source: r.target for r in found.collect()}
    assert all(abs(got[name] - target) < 1e-6 for name, target in zip(names, want, strict=True))


def documents(spark):
    draw, rows = random.Random(1), []
    for n in range(3000):
        source = draw.choice(["web"] * 6 + ["books", "code", None])
        text = draw.choice([None, "", " \t\n"]) if n % 50 == 0 else "\n".join(["w x"] * draw.choice([1, 5, 30, 400]))
        rows.append((n, source, text, n % 3))
    rows += [(7, "web", "a b", 1)] * 3 + [(None, "empty", None, None)]
    return rows, spark.createDataFrame(rows, "doc_id long, source string, text string, Target int").repartition(7)


def test_every_source_comes_near_its_target(spark):
    rows, df = documents(spark)
    found = mixing.mix_sources(df, [3, 1, 2], share=1.5).collect()
    assert len(found) == len(rows)
    sizes = Counter((r[0], len(re.findall(r"[^ \t-\r]+", r[2] or ""))) for r in rows)
    assert Counter((r.doc_id, r["size"]) for r in found) == sizes
    for source in {r.source for r in found}:
        mine = [r for r in found if r.source == source]
        taken = sum(r.copies * r["size"] for r in mine)
        assert mine[0].source_size == sum(r["size"] for r in mine)
        assert abs(taken - mine[0].target) <= max(r["size"] for r in mine)
        assert len({r.copies for r in mine}) <= 2 and max(r.copies for r in mine) <= 2


def test_runs_agree_and_seeds_differ(spark):
    _, df = documents(spark)
    runs = [sorted((r.doc_id or -1, r["size"], r.copies) for r in mixing.mix_sources(part, [3, 1, 2], seed=seed).collect())
            for part, seed in ((df, 0), (df.repartition(3, "doc_id"), 0), (df, 1))]
    assert runs[0] == runs[1] != runs[2]


def test_rows_are_emitted_by_copies(spark):
    rows = spark.createDataFrame([(1, 0), (2, 1), (3, 2)], "doc_id long, copies long")
    assert sorted(r.doc_id for r in mixing.repeated(rows).collect()) == [2, 3, 3]


def test_crossings_stay_exact_far_along(spark):
    places = spark.range(10 ** 11, 10 ** 11 + 1000).select(mixing.crossings(F.col("id"), F.lit(2 * mixing.PARTS), F.lit(mixing.PARTS - 1)).alias("n"))
    assert {r.n for r in places.collect()} == {2}


def test_no_rows(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, source string, text string"), [1]).collect() == []
