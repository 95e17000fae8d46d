"""Operators that compare rows, against brute force on small made-up rows."""

from __future__ import annotations

import itertools
import math
import os
import random
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from terrastat.llm import components, exact_topk, near_vectors, shingle_join, url_filter
from terrastat.session import checkpoint_root

VECTORS = "vec_id long, embedding array<float>, label int"


def classes(ids, links):
    smallest = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def test_components_of_a_long_path_and_a_star(spark):
    links = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 160)] + [(200, 200)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long").repartition(7))
    assert {r.id: r.component for r in found.collect()} == {n: 0 for n in range(61)} | {n: 100 for n in range(100, 160)}


def test_shingle_join_equals_brute_force(spark):
    draw, rows = random.Random(3), []
    for group in range(12):
        words = [draw.choice("abcdefghijklmnop") + str(draw.randrange(40)) for _ in range(draw.choice([2, 5, 40, 90]))]
        for _ in range(5):
            copy = list(words)
            for _ in range(draw.randrange(3)):
                copy[draw.randrange(len(copy))] = "new" + str(draw.randrange(99))
            rows.append((len(rows), " ".join(copy)))
    rows += [(len(rows), None), (len(rows) + 1, " \n"), (0, rows[0][1])]
    sets = {i: {tuple(w[k:k + 3]) for k in range(max(len(w) - 2, 1))} if (w := (t or "").split()) else set() for i, t in rows}
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 10 * len(sets[a] & sets[b]) >= 8 * len(sets[a] | sets[b])]
    found = shingle_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=80).collect()
    want = classes(sets, links)
    assert len(found) == len(rows)
    assert all((r.n_shingles, r.component_id) == (len(sets[r.doc_id]), want[r.doc_id]) for r in found)


def test_large_groups_of_near_copies_equal_brute_force(spark):
    draw, rows = random.Random(11), []
    for base, copies in ((40, 150), (70, 60)):
        words = [f"b{base}w{n}" for n in range(base)]
        for _ in range(copies):
            copy = list(words)
            for _ in range(draw.choice([0, 1, 1, 2, 3, 4])):
                place = draw.randrange(len(copy))
                copy[place:place + draw.randrange(2)] = [draw.choice(["x", "y"]) + str(draw.randrange(30))]
            rows.append((len(rows) * 7 % 1009, " ".join(copy)))
    # A passage that many different texts share.
    rows += [(2000 + n, " ".join([f"own{n}a{k}" for k in range(draw.randrange(25))] + [f"p{k}" for k in range(30)])) for n in range(80)]
    sets = {i: {tuple(w[k:k + 3]) for k in range(len(w) - 2)} for i, t in rows for w in [t.split()]}
    for percent in (80, 90):
        links = [(a, b) for a, b in itertools.combinations(sets, 2) if 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
        want = components_by_hand(sets, links)
        found = shingle_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"), words=3, percent=percent).collect()
        assert {r.doc_id: r.component_id for r in found} == want


def components_by_hand(ids, links):
    root = {i: i for i in ids}
    while changed := [(a, b) for a, b in links if root[a] != root[b]]:
        for a, b in changed:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_shingles_do_not_depend_on_earlier_texts():
    shingler = shingle_join.Shingler(3)
    first = shingler.set_of("a b c").tolist()
    shingler.set_of("some longer words")
    assert shingler.set_of("a b c").tolist() == first


def vectors():
    draw = random.Random(5)
    rows = []
    for n in range(120):
        base = rows[n - 1][1] if n % 3 else [draw.gauss(0, 1) for _ in range(6)]
        rows.append((n, [x + draw.gauss(0, 0.1) for x in base], n % 2 if n < 60 else 1))
    return rows + [(200, None, 1), (201, [0.0] * 6, 1), (202, [float("nan")] + [1.0] * 5, 1), (203, rows[0][1], None), (204, rows[1][1], rows[1][2])]


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "CELL_ROWS", 20)
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 16)
    rows = spark.createDataFrame(vectors(), VECTORS)
    good = {r.vec_id: r for r in rows.collect() if r.vec_id < 200 or r.vec_id == 204}

    def cosine(x, y):
        return sum(a * b for a, b in zip(x, y)) / math.hypot(*x) / math.hypot(*y)

    links = [(a, b) for a, b in itertools.combinations(good, 2)
             if good[a].label == good[b].label and cosine(good[a].embedding, good[b].embedding) >= 0.93]
    want = classes([r[0] for r in vectors()], links)
    found = near_vectors.near_duplicates(rows).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {
        i: (sum(i in link for link in links), c) for i, c in want.items()}


def test_top_products_equal_brute_force(spark):
    rows = spark.createDataFrame(vectors(), VECTORS)
    exact = {r.vec_id: [math.floor(1024 * x) for x in r.embedding] for r in rows.collect() if r.vec_id not in (200, 202)}
    found = exact_topk.top_inner_products(rows, F.col("vec_id") % 50 == 0, k=4).orderBy("query_id", "rank").collect()
    for query in (0, 50, 100):
        best = sorted((-sum(a * b for a, b in zip(exact[query], v)), i) for i, v in exact.items() if i != query)[:4]
        assert [(-r.score, r.vec_id) for r in found if r.query_id == query] == best


def test_top_products_of_repeated_queries(spark):
    base = [(n, [float(n % 17), float(n % 5), 1.0], 0) for n in range(1, 90)]
    repeated = [(100, [1.0, 2.0, 3.0], 0)] * 30 + [(100, [-1.0, 0.5, 0.0], 0), (200, [9.0, 9.0, 9.0], 0)]
    rows = spark.createDataFrame(base + repeated, VECTORS)
    found = exact_topk.top_inner_products(rows, F.col("vec_id") == 100, k=10, scale=2).collect()
    want = []
    for query in ([2, 4, 6], [-2, 1, 0]):
        best = sorted((-sum(2 * a * b for a, b in zip(query, v)), i) for i, v, _ in [*base, repeated[-1]])[:10]
        want += [(100, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found)) == sorted(want)


def test_own_rows_leave_room_for_the_best():
    draw = np.random.default_rng(2)
    vectors = draw.integers(-50, 50, (3000, 8))
    ids = np.arange(3000)
    ids[:200], vectors[:200] = 7, 60
    found, scores = exact_topk.ImpactIndex(ids, vectors).search(7, np.full(8, 60), 10)
    exact = vectors[200:] @ np.full(8, 60)
    assert found.tolist() == (200 + np.lexsort((np.arange(2800), -exact))[:10]).tolist() and 7 not in found
    assert scores.tolist() == np.sort(exact)[::-1][:10].tolist()


def test_pages(spark):
    link = '<a href="https://bad.com/de/x">'
    rows = [(1, "https://A.Example.ORG/es/x?q", ""), (2, "http://x.org", ""), (3, None, None), (4, "no scheme", link), (5, "http://bad.com/de/1", ""),
            (6, "http://points.net/p#f", link), (7, "http://good.com/fr/1", '<a href="//fine.net">'), (8, "http://fine.net/", "")]
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {
        1: ("a.example.org", "/es/x", "example.org/es/", "block"), 2: ("x.org", "", None, "allow"), 3: ("", "", None, "allow"),
        4: ("", "", None, "allow"), 5: ("bad.com", "/de/1", "com/de/", "block"), 6: ("points.net", "/p", None, "block"),
        7: ("good.com", "/fr/1", "com/fr/", "allow"), 8: ("fine.net", "/", None, "allow")}


def verdicts(spark, *pages):
    rows = [(n, url, html) for n, (url, html) in enumerate(pages)]
    return [r.verdict for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_sites_with_a_common_suffix_are_judged_apart(spark):
    rules = (url_filter.Rule("block", "a.co.uk", "/bad/"), url_filter.Rule("allow", "fine.net", "/good/"))
    urls = ["http://a.co.uk/bad/1", "http://a.co.uk/x", "http://b.co.uk/x", "http://www.a.co.uk/y", "http://deep.down.a.co.uk/y", "http://co.uk.example/"]
    pages = spark.createDataFrame([(n, url, "") for n, url in enumerate(urls)], "page_id long, url string, html string")
    found = url_filter.judge_pages(pages, rules).orderBy("page_id").collect()
    assert [r.verdict for r in found] == ["block", "block", "allow", "block", "block", "allow"]


def test_one_blocked_page_among_many_allowed_ones(spark):
    mixed = [(f"http://site.com/fr/{n}", "") for n in range(50)] + [("http://site.com/de/1", ""), ("http://site.com/other", "")]
    assert verdicts(spark, *mixed) == ["allow"] * 50 + ["block", "allow"]
    assert verdicts(spark, ("http://site.com/fr/1", ""), ("http://site.com/de/1", ""), ("http://site.com/de/2", ""), ("http://site.com/x", ""))[-1] == "block"


def test_trust_and_distrust_equal_pagerank_by_matrix(spark):
    names, links = "abcde", [("a", "b", 1), ("a", "c", 3), ("b", "c", 1), ("c", "a", 2), ("d", "c", 1), ("c", "e", 2)]
    seeds = {"a": (2.0, 0.0), "d": (1.0, 0.0), "e": (0.0, 5.0), "b": (0.0, 1.0)}
    found = {r.host: (r.trust, r.distrust) for r in url_filter.spread(
        spark.createDataFrame(links, "source string, target string, weight long"),
        spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double")).collect()}
    weights = np.zeros((5, 5))
    for source, target, weight in links:
        weights[names.index(source), names.index(target)] = weight
    for kind, ways in enumerate((weights, weights.T)):
        moves = ways / np.maximum(ways.sum(axis=1, keepdims=True), 1)
        start = np.array([seeds.get(h, (0, 0))[kind] for h in names])
        rank = start
        for _ in range(12):
            rank = 0.15 * start + 0.85 * rank @ moves
        assert [found.get(h, (0, 0))[kind] for h in names] == pytest.approx(rank.tolist())


def test_near_copy_stage_keeps_one_of_each_group(spark):
    text = " ".join(f"w{n}" for n in range(60))
    other = " ".join(f"v{n}" for n in range(60))
    rows = [(1, text, "x"), (2, text + " more", "x"), (3, "something else", "x"), (3, "something else", "x"), (4, None, None),
            (5, text, "x"), (5, other, "x"), (None, text, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Component string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(
        [(1, text), (3, "something else"), (4, None), (5, other), (None, text)])


def test_common_phrases_do_not_relate_texts_when_cells_are_crowded(spark, monkeypatch):
    """Few cells for many shingles, as on a large corpus; the texts are made up."""
    monkeypatch.setattr(shingle_join, "CELLS", 8)
    compared = []
    differences = shingle_join._differences
    monkeypatch.setattr(shingle_join, "_differences", lambda members, *rest: compared.append(members.count()) or differences(members, *rest))
    phrase = " ".join(f"common{i}" for i in range(40))
    rows = [(i, " ".join(f"w{i}x{j}" for j in range(60)) + " " + phrase) for i in range(100)]
    rows.append((100, rows[7][1] + " end"))
    found = shingle_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {row.doc_id: row.component_id for row in found} == {i: i for i in range(100)} | {100: 7}
    assert compared == [0, 0]


def test_shingle_join_leaves_nothing_but_its_result_on_disk(spark):
    folder = urlparse(checkpoint_root(spark)).path
    before = set(os.listdir(folder))
    text = " ".join(f"w{n}" for n in range(60))
    rows = [(n, f"{text} end{n}") for n in range(30)] + [(30, "another text")]
    found = shingle_join.similar_texts(spark.createDataFrame(rows, "doc_id long, text string"))
    left = [name for name in set(os.listdir(folder)) - before if not name.startswith("rdd-")]
    assert len(left) == 1 and left[0].startswith("text-classes")
    assert {row.doc_id: row.component_id for row in found.collect()} == {n: 0 for n in range(30)} | {30: 30}
