"""Comparison of sources against a plain version over every kept term."""

from __future__ import annotations

import random
import re
from collections import Counter

from terrastat.llm import divergence


def plain(rows: list[tuple], least: int, top: int) -> set[tuple]:
    groups, documents, result = {}, {}, set()
    for lang, source, text in rows:
        lang, source, text = lang or "", source or "", text or ""
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        groups.setdefault(lang, {}).setdefault(source, Counter()).update(terms)
        documents.setdefault(lang, Counter()).update(set(terms))
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= least]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10 ** 9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        own, whole = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for source, p in own.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // (p[t] + q[t]) for t in kept), other.encode()) for other, q in own.items() if other != source]
            terms = [(-((p[t] - whole[t]) ** 2 // (p[t] + whole[t])), t.encode()) for t in kept if sources[source][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                result |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return result


def test_equals_the_plain_version(spark):
    draw, rows = random.Random(4), []
    words = [f"{a}{b}" for a in "abcdefgé" for b in ("x", "Y", "ß", "Ä", "zz")]
    for _ in range(400):
        chosen = words[draw.randrange(20):]
        rows.append((draw.choice(["en", "pt", None]), draw.choice(["a", "b", "c", "é", None]), draw.choice(["-", " ", "1"]).join(draw.choices(chosen, k=draw.randrange(9)))))
    rows += [rows[0]] * 30 + [("en", "b", rows[0][2])] * 3 + [("few", "a", "one two"), ("few", "b", None), ("few", "c", "12 ..."), ("one", "a", "x" * 9000)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, Term int").repartition(5)
    found = [tuple(r) for r in divergence.compare_sources(df, least_documents=5, top=4).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(rows, 5, 4)


def test_held_words_are_handed_on_in_parts(monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(divergence, "HELD_WORDS", 3)
    copies = pa.array([[{"source": "a", "times": 1}], [{"source": "a", "times": 2}, {"source": "b", "times": 1}]])
    batch = pa.RecordBatch.from_arrays([pa.array(["en", "en"]), pa.array(["One two two three four", "two x"]), copies], names=["lang", "text", "copies"])
    totals = Counter()
    for part in divergence.count_words(iter([batch])):
        for row in part.to_pylist():
            totals[row["source"], row["term"], "documents"] += row["documents"]
            totals[row["source"], row["term"], "count"] += row["count"]
    assert totals["a", "two", "count"] == 4 and totals["a", "two", "documents"] == 3 and totals["b", "x", "count"] == 1


def test_no_rows(spark):
    assert divergence.compare_sources(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
