"""Texts and addresses that are nearly alike, against comparing all of them. Addresses are made up for the tests."""

from __future__ import annotations

import random


from pyspark.sql import functions as F

from terrastat.functions.text import digit_runs, search_form
from terrastat.operators.near_texts import near_texts
from terrastat.plans import schools


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for n, x in enumerate(a, 1):
        last, row[0] = row[0], n
        for m, y in enumerate(b, 1):
            last, row[m] = row[m], min(row[m] + 1, row[m - 1] + 1, last + (x != y))
    return row[-1]


def misspelt(text: str, draw: random.Random, errors: int) -> str:
    for _ in range(errors):
        at, kind = draw.randrange(len(text) + 1), draw.randrange(3)
        text = text[:at] + ("" if kind == 0 else draw.choice("ab ")) + text[at + (kind != 1):]
    return text


def test_no_pair_is_missed(spark):
    draw = random.Random(8)
    base = ["".join(draw.choices("abcdef ", k=draw.choice([0, 1, 3, 4, 8, 9, 10, 19, 20, 31, 60]))) for _ in range(70)]
    left = [(n % 2, text) for n, text in enumerate(base)] + [(0, None), (None, "abc"), (0, base[0])]
    right = [(n % 2, misspelt(text, draw, draw.randrange(len(text) // 9 + 2))) for n, text in enumerate(base * 3) if text] + [(0, None), (None, "abc")]
    found = near_texts(spark.createDataFrame(left, "k int, text string"), spark.createDataFrame(right, "k int, text string"), ["k"]).collect()
    want = {(k, a, b, distance(a, b)) for k, a in left for j, b in right
            if k == j and None not in (k, a, b) and 10 * distance(a, b) <= max(len(a), len(b))}
    assert len(want) > 60 and len(found) == len(want) and set(map(tuple, found)) == want


def test_search_form(spark):
    texts = ["  Praça  São-João, nº 12/b", "ÀÉÎÕÜ ç ñ ş ẽ", "ão", "--", "", None, "東京 5", "R. 7 de Setembro, 15"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(search_form(F.col("t")).alias("s"), digit_runs(search_form(F.col("t"))).alias("d"))
    assert [tuple(r) for r in rows.collect()] == [
        ("PRACA SAO JOAO Nº 12 B", "12"), ("AEIOU C N S E", ""), ("AO", ""), ("", ""), ("", ""), (None, None), ("東京 5", "5"), ("R 7 DE SETEMBRO 15", "7 15")]


def test_addresses_are_found_despite_spelling(spark):
    gazetteer = [("Rua das Flores, 10", "Ouro Preto", "MG", "35400-000", 1.0, 2.0, 0.5), ("RUA DAS FLORES, 10", "Ouro Preto", "MG", "99999-000", 3.0, 4.0, 0.9),
                 ("Rua das Flores, 11", "Ouro Preto", "MG", None, 5.0, 6.0, 0.9), ("Rua das Cores, 10", "Ouro Preto", "MG", None, 7.0, 8.0, 0.9)]
    addresses = [(1, "Rua das Flores, 10", "Ouro Preto", "MG", "35400-000"), (2, "RUA DAS FLRES 10", "OURO PRETO", "mg", "35400000"),
                 (3, "Rua das Flres, 10", "Ouro Preto", "MG", None), (4, "Rua das Flores, 12", "Ouro Preto", "MG", None), (5, None, "Ouro Preto", "MG", None),
                 (6, "Rua das Flores, 10", "Mariana", "MG", "35400-000")]
    found = schools.match_addresses(spark.createDataFrame(addresses, "address_id long, endereco string, NO_MUNICIPIO string, NO_UF string, CO_CEP string"),
                                    spark.createDataFrame(gazetteer, "street string, city string, state string, postalcode string, lat double, long double, importance double"))
    assert {r.address_id: tuple(r)[1:] for r in found.collect()} == {
        1: ("exact", 1.0, 2.0, 0), 2: ("near", 1.0, 2.0, 1), 3: ("near", 3.0, 4.0, 1), 4: (None,) * 4, 5: (None,) * 4, 6: (None,) * 4}
