"""Ingest of age exports: restarts, long fields and empty texts. All lines are made up for the tests."""

from __future__ import annotations

import pytest

from terrastat.plans import age, territory
from terrastat.sources import export_tables
from terrastat.sources.framed_text import export_records

LINES = "file_name string, line_no int, line string"


def export(name: str, data: list[str]) -> list[tuple]:
    lines = ["t1", "t2", "t3", "header", *data, "Fonte: x"]
    return [(name, n, line) for n, line in enumerate(lines, 1)]


def stored(spark, tmp_path) -> str:
    rows = (export("censos_1970_2010_a.csv", ['1,"A (X)",0 a 4 anos,2000,Homens,5', "broken"])
            + export("censos_1970_2010_b.csv", ['2,"B (X)",0 a 4 anos,2000,Homens,7']))
    spark.createDataFrame(rows, LINES).write.parquet(f"{tmp_path}/in/age_sex_lines.parquet")
    return f"{tmp_path}/in"


@pytest.mark.parametrize("writes", [0, 1, 2])
def test_a_stopped_ingest_is_completed_by_the_next(spark, tmp_path, monkeypatch, writes):
    folder, write, done = stored(spark, tmp_path), export_tables.overwrite_partitions, []

    def stops(*args):
        if len(done) == writes:
            raise RuntimeError("stopped")
        done.append(write(*args))

    monkeypatch.setattr(export_tables, "overwrite_partitions", stops)
    with pytest.raises(RuntimeError):
        age.age_export_ingest(spark, folder, f"{tmp_path}/out")
    monkeypatch.setattr(export_tables, "overwrite_partitions", write)
    for _ in range(2):
        records = age.age_export_ingest(spark, folder, f"{tmp_path}/out")
        assert sorted(r.munic_co for r in records.collect()) == [1, 2]
        assert [r.line for r in export_tables.read_quarantine(spark, f"{tmp_path}/out").collect()] == ["broken"]


def test_long_quoted_and_empty_fields(spark):
    name = "x" * 1_000_000
    rows = export("censos_1970_2010_a.csv", [f'1,"{name}",0 a 4 anos,2000,Homens,5', "2,,0 a 4 anos,2000,Homens,5",
                                             '3,"say ""A, B""",0 a 4 anos,2000,Homens,5', '4,"open,0 a 4 anos,2000,Homens,5'])
    records = export_records(spark.createDataFrame(rows, LINES))[0]
    found = {r.munic_co: r.munic_no for r in records.collect()}
    assert (found[1], found[2], found[3]) == (name, "", 'say "A, B"')


def test_every_conflicting_code_is_named(spark):
    rows = [(code, name) for code in range(30) for name in "ab"]
    assert territory.conflicting_codes(spark.createDataFrame(rows, "munic_co long, name string")) == list(range(30))
