"""Column functions on small hand-built rows, including odd values."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import functions as F

from terrastat.functions.calendar import CENSUS_DATES, periods, years_between
from terrastat.functions.categories import (DENSITY_BREAKS, DENSITY_LABELS, age_group_labels,
                                            bin_left_closed, ordinal_of)
from terrastat.functions.formatting import br_integer, br_percent
from terrastat.functions.numbers import parse_code_text, ratio
from terrastat.functions.text import clean_name, leading_integer, strip_space
from terrastat.plans.age import harmonized_label
from terrastat.plans.schools import address, device_count


def test_period_lengths():
    assert years_between(date(1991, 9, 1), date(2000, 8, 1)) == 8 + 335 / 366
    lengths = [t for _, _, t in periods(CENSUS_DATES)]
    assert lengths[0] == 10 and lengths[1] == 11 and lengths[3] == 10 and lengths[4] == 12
    assert math.isclose(lengths[2], 8.915301, abs_tol=1e-6)


def test_brazilian_formats(spark):
    df = spark.createDataFrame([(0.0433, 1234567), (-0.0004, 950), (-0.00001, -1234), (None, None)],
                               "rate double, pop bigint")
    got = df.select(br_percent(F.col("rate"), 2).alias("p"), br_integer(F.col("pop")).alias("n")).collect()
    assert [r.p for r in got] == ["4,33%", "-0,04%", "0,00%", "..."]
    assert [r.n for r in got] == ["1.234.567", "950", "-1.234", "..."]
    shares = spark.createDataFrame([(54.62,), (100.0,), (0.05,), (0.15,)], "s double")
    # Half to even at one decimal: 0.05 -> 0,0 and 0.15 -> 0,2.
    assert [r.t for r in shares.select(br_percent(F.col("s"), 1, scale=1.0).alias("t")).collect()] == [
        "54,6%", "100,0%", "0,0%", "0,2%"]


def test_density_bins(spark):
    values = [0.0, 0.99, 1.0, 149.9, 150.0, 1000.0, -1.0, None, float("nan")]
    df = spark.createDataFrame([(v,) for v in values], "d double")
    label, ordinal = bin_left_closed(F.col("d"), DENSITY_BREAKS, DENSITY_LABELS)
    got = [(r.l, r.o) for r in df.select(label.alias("l"), ordinal.alias("o")).collect()]
    assert got == [("<1", 1), ("<1", 1), ("1-5", 2), ("100-150", 7), (">150", 8), (">150", 8),
                   (None, None), (None, None), (None, None)]


def test_text_cleaning(spark):
    # Made-up names: tabs and no-break spaces around, and a combining accent.
    df = spark.createDataFrame([("\t São José ",), (None,), ("  ",)], "s string")
    got = [r.c for r in df.select(clean_name("s").alias("c")).collect()]
    assert got == ["São José", None, ""]
    assert df.select(strip_space(F.lit(" a b ")).alias("x")).first().x == "a b"


def test_code_parsing(spark):
    df = spark.createDataFrame([(" 1100015 ",), ("1100015.0",), ("IGNORADO",), (None,), ("11.5",)], "s string")
    assert [r.c for r in df.select(parse_code_text(F.col("s")).alias("c")).collect()] == [
        1100015, 1100015, None, None, None]


def test_age_labels(spark):
    labels = ["0 a 4 anos", "85 a 89 anos", "100 anos ou mais", "Idade ignorada", "80 a 84 anos", None]
    df = spark.createDataFrame([(v,) for v in labels], "g string")
    assert [r.h for r in df.select(harmonized_label(F.col("g")).alias("h")).collect()] == [
        "0-4", "80+", "80+", "Idade ignorada", "80+", None]
    assert age_group_labels()[:2] == ["0-4", "5-9"] and age_group_labels()[-1] == "80+"
    assert len(age_group_labels()) == 17
    assert age_group_labels(pad=True)[1] == "05-09"
    firsts = spark.createDataFrame([("5 a 9 anos",), ("Total",), ("100 anos ou mais",)], "g string")
    assert [r.n for r in firsts.select(leading_integer(F.col("g")).alias("n")).collect()] == [5, None, 100]
    assert spark.range(1).select(ordinal_of(F.lit("80+"), age_group_labels()).alias("o")).first().o == 17
    assert spark.range(1).select(ordinal_of(F.lit("x"), age_group_labels()).alias("o")).first().o is None


def test_address_and_devices(spark):
    rows = [("RUA A", None), ("RUA A", "12"), ("RUA A", "S/N"), ("RUA ASNO", "S/NO"), ("RUA B", "Nº 5")]
    df = spark.createDataFrame(rows, "street string, number string")
    got = [r.a for r in df.select(address(F.col("street"), F.col("number")).alias("a")).collect()]
    assert got == ["RUA A", "RUA A, 12", "RUA A, ", "RUA AO, ", "RUA B, N 5"]
    counts = spark.createDataFrame([(88888, 2, 3), (1, None, 3), (0, 0, 0)],
                                   "QT_DESKTOP_ALUNO int, QT_COMP_PORTATIL_ALUNO int, QT_TABLET_ALUNO int")
    assert [r.d for r in counts.select(device_count().alias("d")).collect()] == [5, None, 0]


def test_ratio_guards(spark):
    df = spark.createDataFrame([(3, 0), (3, None), (1, 4)], "a int, b int")
    assert [r.r for r in df.select(ratio(F.col("a"), F.col("b")).alias("r")).collect()] == [None, None, 0.25]
