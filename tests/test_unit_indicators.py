"""Indicators of every unit: laws on the test tables and small made-up examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from terrastat.plans import age, population, schools
from tests.conftest import data_dir, rows

FOLDERS = pytest.mark.parametrize("folder", ["sf0.01", "odd"])


@FOLDERS
def test_shares_within_a_parent_sum_to_100(spark, folder):
    shares = population.share_of_parent_all_levels(spark, data_dir(folder)).cache()
    parent = ["level", "parent_level", "parent_code", "year", "sit"]
    sums = shares.groupBy(*parent).agg(F.sum("share").alias("s"), F.max("parent_pop").alias("p")).collect()
    assert sums and all((r.s or 0) == pytest.approx(100 if r.p else 0) for r in sums)
    published = population.territorial_rollup(spark, data_dir(folder)).select(
        F.col("level").alias("parent_level"), F.col("unit_code").alias("parent_code"), "year", "sit", F.col("pop").alias("published"))
    wrong = shares.join(published, ["parent_level", "parent_code", "year", "sit"], "left")
    assert wrong.where(~F.col("published").eqNullSafe(F.col("parent_pop"))).count() == 0


@FOLDERS
def test_age_stages_lose_nobody(spark, folder):
    counts = age.age_dependency_all_units(spark, data_dir(folder)).cache()
    codes = population.register_codes(spark, data_dir(folder)).select("munic_co")
    people = age.harmonize_age_labels(spark, data_dir(folder)).join(codes, "munic_co", "left_semi")
    expected = {r.ano: r.p for r in people.groupBy("ano").agg(F.sum("pop").alias("p")).collect()}
    total = F.sum(F.col("young") + F.col("working") + F.col("old") + F.col("unknown"))
    for level in ("municipality", "meso", "country"):
        found = {r.ano: r.p for r in counts.where(F.col("level") == level).groupBy("ano").agg(total.alias("p")).collect()}
        assert found == pytest.approx(expected)


def test_unknown_ages_without_known_ones_are_kept_on_request(spark):
    groups = spark.createDataFrame([(1, 2000, "Homens", age.UNKNOWN_AGE, 4), (2, 2000, "Homens", age.UNKNOWN_AGE, 4),
                                    (2, 2000, "Homens", "0-4", 6)], "munic_co long, ano int, sex string, grid string, pop long")
    kept = sorted((r.munic_co, r.grid, r.pop) for r in age.spread_unknown(groups, keep_unplaced=True).collect())
    assert kept == [(1, age.UNKNOWN_AGE, 4.0), (2, "0-4", 10.0)]


@FOLDERS
def test_focus_rows_of_the_full_age_table(spark, folder):
    codes = population.register_codes(spark, data_dir(folder)).where("meso_co = 1101").select("munic_co")
    everywhere = age.age_table_by_sex_all_municipalities(spark, data_dir(folder))
    focus = everywhere.join(codes, "munic_co", "left_semi")
    assert rows(focus.toPandas()) == rows(age.age_table_by_sex(spark, data_dir(folder)).toPandas())


@FOLDERS
def test_regional_school_indicators_agree_between_levels(spark, folder):
    found = schools.school_indicators_by_region(spark, data_dir(folder)).groupBy("NU_ANO_CENSO", "level").agg(
        F.sum("n_schools").alias("n"), F.sum("rooms_used").alias("r"), F.sum("devices").alias("d")).collect()
    assert len({r.level for r in found}) == 3
    assert len({(r.NU_ANO_CENSO, r.n, r.r, r.d) for r in found}) == len({r.NU_ANO_CENSO for r in found})


def test_schools_open_close_move_and_pause(spark):
    made_up = [(1, 10, 2019, 1), (1, 10, 2020, 1), (1, 20, 2021, 1),  # moves
               (2, 10, 2019, 1), (2, 10, 2020, 2), (2, 10, 2021, 1),  # pauses
               (3, 30, 2020, 2)]  # never active
    data = spark.createDataFrame(made_up, "CO_ENTIDADE long, CO_MUNICIPIO long, NU_ANO_CENSO int, TP_SITUACAO_FUNCIONAMENTO int")
    assert sorted(tuple(r) for r in schools.status_changes(data).collect()) == [
        (10, 2019, 2, None, None), (10, 2020, 1, 0, 1), (10, 2021, 1, 1, 1),
        (20, 2019, 0, None, None), (20, 2020, 0, 0, 0), (20, 2021, 1, 1, 0)]
    assert schools.status_changes(data.limit(0)).count() == 0


@FOLDERS
def test_directory_lists_every_school_once(spark, folder):
    directory = schools.school_directory(spark, data_dir(folder))
    ids = schools.microdata(spark, data_dir(folder)).where("CO_ENTIDADE is not null and NU_ANO_CENSO is not null").select("CO_ENTIDADE")
    assert directory.count() == directory.select("CO_ENTIDADE").distinct().count() == ids.distinct().count()


def test_readable_address_removes_whole_words_only(spark):
    cases = [("RUA SNALA", "SN", "RUA SNALA, "), ("RUA A", "S/Nº", "RUA A, "), ("RUA A", None, "RUA A"),
             ("AV S/NO,SN", "s/n", "AV ,, s/n"), ("RUA A", "12º", "RUA A, 12")]
    data = spark.createDataFrame(cases, "street string, number string, expected string")
    found = data.select(schools.readable_address(F.col("street"), F.col("number")).alias("a"), "expected").collect()
    assert [r.a for r in found] == [r.expected for r in found]
