"""Framed export parsing on made-up export lines."""

from __future__ import annotations

from terrastat.sources.framed_text import export_records

# Made-up exports: one without a footer, one with two footers and a
# data-shaped line after the first, one latest-census file, one unknown file.
LINES = [
    ("censos_1970_2010_a.csv", 1, "Quadro"), ("censos_1970_2010_a.csv", 2, "Variavel"),
    ("censos_1970_2010_a.csv", 3, "Situacao"), ("censos_1970_2010_a.csv", 4, '"Cod.","Unidade"'),
    ("censos_1970_2010_a.csv", 5, '1100015,"Vila, ""Nova"" (AB)",0 a 4 anos,1970,Homens,12'),
    ("censos_1970_2010_a.csv", 6, '1100015,"Vila (AB)",Idade ignorada,1970,Homens,-'),
    ("censos_1970_2010_a.csv", 7, 'x1100015,"Vila (AB)",5 a 9 anos,1970,Homens,3'),
    ("censos_1970_2010_a.csv", 8, '1100015,"Vila (AB)",5 a 9 anos,1970,Homens'),
    ("censos_1970_2010_a.csv", 9, '1100015,"Vila (AB)",5 a 9 anos,1970,Homens,7'),
    ("censos_1970_2010_b.csv", 1, "t"), ("censos_1970_2010_b.csv", 2, "t"), ("censos_1970_2010_b.csv", 3, "t"),
    ("censos_1970_2010_b.csv", 4, "h"),
    ("censos_1970_2010_b.csv", 5, "1100028,B,0 a 4 anos,1980,Mulheres,5"),
    ("censos_1970_2010_b.csv", 6, "Fonte: primeira"),
    ("censos_1970_2010_b.csv", 7, "1100028,B,0 a 4 anos,1980,Mulheres,99"),
    ("censos_1970_2010_b.csv", 8, "Fonte: segunda"),
    ("censo_2022_c.csv", 1, "t"), ("censo_2022_c.csv", 2, "t"), ("censo_2022_c.csv", 3, "h"),
    ("censo_2022_c.csv", 4, '1100015,"V (AB)","Município",0 a 4 anos,2022,Homens,40'),
    ("censo_2022_c.csv", 5, "Fonte: x"),
    ("other_file.csv", 5, "1,a,b,1970,H,1"),
]


def test_framing_and_quarantine(spark):
    df = spark.createDataFrame(LINES, "file_name string, line_no int, line string")
    records, quarantine = export_records(df)
    got = sorted((r.file_name, r.line_no, r.munic_co, r.munic_no, r.grid, r.ano, r.sex, r.pop)
                 for r in records.collect())
    assert got == [
        ("censo_2022_c.csv", 4, 1100015, "V (AB)", "0 a 4 anos", 2022, "Homens", 40),
        ("censos_1970_2010_a.csv", 5, 1100015, 'Vila, "Nova" (AB)', "0 a 4 anos", 1970, "Homens", 12),
        ("censos_1970_2010_a.csv", 6, 1100015, "Vila (AB)", "Idade ignorada", 1970, "Homens", None),
        ("censos_1970_2010_a.csv", 9, 1100015, "Vila (AB)", "5 a 9 anos", 1970, "Homens", 7),
        ("censos_1970_2010_b.csv", 5, 1100028, "B", "0 a 4 anos", 1980, "Mulheres", 5),
    ]
    bad = sorted((r.line_no, r.reason) for r in quarantine.collect())
    assert bad == [(7, "munic_co"), (8, "field_count")]
