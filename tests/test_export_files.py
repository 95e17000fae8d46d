"""Ingest of export text files. All lines are made up for the tests."""

from __future__ import annotations

import random

import pytest

from terrastat.plans import age
from terrastat.sources import store
from terrastat.sources.framed_text import export_records
from terrastat.sources.text_lines import numbered_lines

NAME = "censos_1970_2010_{}.csv".format


def write(folder, files: dict[str, str]) -> str:
    folder.mkdir(exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    spark.conf.set("spark.sql.files.openCostInBytes", "1")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_line_numbers_do_not_depend_on_blocks(spark, tmp_path, small_blocks):
    draw = random.Random(6)
    lines = {f"{n} é+%20.txt": ["".join(draw.choices("aé\r,\"", k=draw.choice([0, 1, 9, 60]))) for _ in range(80)] for n in range(3)}
    # The last file has no line feed at its end; another one is empty.
    files = {name: "\n".join(part) + ("" if name[0] == "2" and part[-1] else "\n") for name, part in lines.items()} | {"none.txt": ""}
    found = numbered_lines(spark, write(tmp_path / "in", files)).collect()
    assert {(r.file_name, r.line_no): r.line for r in found} == {
        (name, n): line for name, part in lines.items() for n, line in enumerate(part, 1)}
    assert len(found) == 240


def export(*data: str, footer: str = "Fonte: x\n9,A,0 a 4 anos,2000,Homens,1\n") -> str:
    return "t1\nt2\nt3\nheader\n" + "".join(f"{line}\n" for line in data) + footer


def test_missing_and_unreadable_counts(spark, tmp_path, small_blocks):
    counts = {"5": "ok", "0": "ok", "": "missing", "NA": "missing", "...": "missing", "-": "missing", '"-"': "missing", "n/a": "invalid", "1.5": "invalid",
              "--": "invalid"}
    data = [f'{n},"A, B",0 a 4 anos,2000,Homens,{count}' for n, count in enumerate(counts)]
    folder = write(tmp_path / "in", {NAME("a"): export(*data, "broken", data[0]), "other.csv": "1,2\n"})
    found = age.age_export_files_ingest(spark, folder, f"{tmp_path}/table").collect()
    assert {r.munic_co: r.pop_status for r in found} == dict(enumerate(counts.values()))
    assert [r.line_no for r in found if r.munic_co == 0] in ([5, 16], [16, 5])
    assert all((r.pop is None) == (r.pop_status != "ok") and r.munic_no == "A, B" for r in found)
    bad = age.quarantined_file_lines(spark, f"{tmp_path}/table").collect()
    assert [(r.line_no, r.line, r.reason) for r in bad] == [(15, "broken", "field_count")]


def test_files_are_loaded_once_also_after_a_stop(spark, tmp_path, monkeypatch):
    line, table = "{},A,0 a 4 anos,2000,Homens,5".format, f"{tmp_path}/table"
    folder = write(tmp_path / "in", {NAME("a"): export(line(1), line(2)), NAME("empty"): export()})
    first = age.age_export_files_ingest(spark, folder, table)
    write(tmp_path / "in", {NAME("b"): export(line(3), footer="")})
    written = store.write_files

    def stops(*args):
        written(*args)
        raise RuntimeError("stopped")

    monkeypatch.setattr(store, "write_files", stops)
    with pytest.raises(RuntimeError):
        age.age_export_files_ingest(spark, folder, table)
    monkeypatch.setattr(store, "write_files", written)
    for _ in range(2):
        assert sorted(r.munic_co for r in age.age_export_files_ingest(spark, folder, table).collect()) == [1, 2, 3]
    assert sorted(r.munic_co for r in first.collect()) == [1, 2]
    assert len(store.publications(spark, table)) == 2


def test_files_give_the_records_of_the_table_of_lines(spark, tmp_path, small_blocks):
    data = [f'{n},"A ""x""",{n % 9} a 4 anos,2000,Homens,{n}' for n in range(300)]
    files = {NAME(k): export(*data[k::3]) for k in range(3)}
    rows = [(name, n, line) for name, content in files.items() for n, line in enumerate(content.splitlines(), 1)]
    want = export_records(spark.createDataFrame(rows, "file_name string, line_no int, line string"))[0]
    found = age.age_export_files_ingest(spark, write(tmp_path / "in", files), f"{tmp_path}/table").drop("pop_status")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))
