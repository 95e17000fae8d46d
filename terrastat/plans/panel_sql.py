"""SQL statements (DuckDB dialect) for the focus panel and its indicators."""

from __future__ import annotations

from terrastat.plans.population_sql import MUNICIPAL_SERIES_CTE, REGISTER_CODES_CTE

_YEARS = (1970, 1980, 1991, 2000, 2010, 2022)
_EARLY = [f"{s}_{y}" for y in (1970, 1980, 1991, 2000, 2010) for s in ("total", "urb", "rur")]
_LATE = ["total2022", "urb2022", "rur2022"]
_MEASURES = [c.replace("_", "") for c in _EARLY] + _LATE

# Unicode-aware trim (white space and separators at both ends).
_TRIM = "regexp_replace({}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


def _clean(col: str) -> str:
    return "nfc_normalize(" + _TRIM.format(col) + ")"


def _sums(cols: list[str], zero: bool) -> str:
    fmt = "CAST(coalesce(sum({c}), 0) AS BIGINT) AS {a}" if zero else "CAST(sum({c}) AS BIGINT) AS {a}"
    return ", ".join(fmt.format(c=c, a=c.replace("_", "")) for c in cols)


PANEL_CTE = f"""focus AS (SELECT DISTINCT munic_co FROM territory_register WHERE meso_co = 1101),
wide_rows AS (SELECT DISTINCT * FROM population_wide WHERE code IS NOT NULL),
res AS (SELECT DISTINCT * FROM residence_latest),
early AS (
  SELECT 1 AS ordem, code AS ut_co, {_sums(_EARLY, False)} FROM wide_rows
    WHERE level = 'MU' AND code IN (SELECT munic_co FROM focus) GROUP BY code
  UNION ALL SELECT 2, 1101, {_sums(_EARLY, True)} FROM wide_rows
    WHERE level = 'MU' AND code IN (SELECT munic_co FROM focus) HAVING count(*) > 0
  UNION ALL SELECT 3, 11, {_sums(_EARLY, True)} FROM wide_rows
    WHERE level = 'MU' AND code // 100000 = 11 HAVING count(*) > 0
  UNION ALL SELECT 4, 1, {_sums(_EARLY, False)} FROM wide_rows
    WHERE level = 'BR' AND code = 1 HAVING count(*) > 0),
late AS (
  SELECT 1 AS ordem, code AS ut_co, {_sums(_LATE, False)} FROM res
    WHERE code IN (SELECT munic_co FROM focus) GROUP BY code
  UNION ALL SELECT 2, 1101, {_sums(_LATE, True)} FROM res
    WHERE code IN (SELECT munic_co FROM focus) HAVING count(*) > 0
  UNION ALL SELECT 3, code, {_sums(_LATE, False)} FROM res WHERE code = 11 GROUP BY code
  UNION ALL SELECT 4, code, {_sums(_LATE, False)} FROM res WHERE code = 1 GROUP BY code),
names AS (
  SELECT 1 AS ordem, munic_co AS ut_co, min({_clean('munic_no')}) AS ut FROM territory_register
    WHERE meso_co = 1101 GROUP BY munic_co
  UNION ALL SELECT 2, 1101, min({_clean('meso_no')}) FROM territory_register WHERE meso_co = 1101
    HAVING count(*) > 0
  UNION ALL SELECT CASE level WHEN 'UF' THEN 3 ELSE 4 END, code, min({_TRIM.format('name')})
    FROM population_wide WHERE (level = 'UF' AND code = 11) OR (level = 'BR' AND code = 1)
    GROUP BY level, code),
panel AS (
  SELECT CAST(e.ut_co AS BIGINT) AS ut_co, n.ut, CAST(e.ordem AS INTEGER) AS ordem,
         {", ".join(f"CAST({m} AS BIGINT) AS {m}" for m in _MEASURES)}
  FROM early e JOIN late l USING (ordem, ut_co) LEFT JOIN names n USING (ordem, ut_co))"""

_ORDERED = ", ".join(f"{s}{y}" for y in _YEARS for s in ("total", "urb", "rur"))

POPULATION_PANEL_SQL = f"WITH {PANEL_CTE} SELECT ut_co, ut, ordem, {_ORDERED} FROM panel"

_PERIODS = [(1970, 1980, "10.0"), (1980, 1991, "11.0"), (1991, 2000, "(8 + 335.0 / 366)"),
            (2000, 2010, "10.0"), (2010, 2022, "12.0")]

GROWTH_CTE = PANEL_CTE + """,
growth AS (SELECT ut_co, ut, ordem, """ + ", ".join(
    f"CASE WHEN total{a} > 0 AND total{b} > 0 THEN ln(CAST(total{b} AS DOUBLE) / total{a}) / {t} END AS gr{a}_{b}"
    for a, b, t in _PERIODS) + " FROM panel)"

INTERCENSAL_GROWTH_BUILD_SQL = f"WITH {GROWTH_CTE} SELECT * FROM growth"

GROWTH_LONG_CTE = GROWTH_CTE + """,
growth_long AS (""" + "\n  UNION ALL ".join(
    f"SELECT ut_co, ut, ordem, '{a}-{b}' AS period, gr{a}_{b} AS rate FROM growth" for a, b, _ in _PERIODS) + ")"

GROWTH_COMPARISON_SQL = f"""WITH {GROWTH_LONG_CTE},
means AS (SELECT ut_co, avg(rate) AS m FROM growth_long WHERE ordem = 1 AND rate IS NOT NULL GROUP BY ut_co),
ranks AS (SELECT ut_co, CAST(row_number() OVER (ORDER BY m, ut_co) AS INTEGER) AS mean_rank FROM means)
SELECT g.ut_co, g.ordem, g.period, g.rate, CASE WHEN g.ordem = 1 THEN r.mean_rank END AS mean_rank
FROM growth_long g LEFT JOIN ranks r ON r.ut_co = g.ut_co
WHERE g.rate IS NOT NULL"""

TRANSPOSE_GROWTH_SQL = f"""WITH {GROWTH_LONG_CTE},
periods(period) AS (VALUES ('1970-1980'), ('1980-1991'), ('1991-2000'), ('2000-2010'), ('2010-2022'))
SELECT p.period,
  (SELECT max(rate) FROM growth_long g WHERE g.period = p.period AND g.ut_co = 1) AS rate_1,
  (SELECT max(rate) FROM growth_long g WHERE g.period = p.period AND g.ut_co = 11) AS rate_11,
  (SELECT max(rate) FROM growth_long g WHERE g.period = p.period AND g.ut_co = 1101) AS rate_1101
FROM periods p"""

URBANIZATION_RATE_SQL = f"WITH {PANEL_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT ut_co, ordem, {y} AS year, CAST(urb{y} AS DOUBLE) / NULLIF(total{y}, 0) AS rate FROM panel"
    for y in _YEARS)

SHARES_CTE = PANEL_CTE + """,
mun AS (""" + "\n  UNION ALL ".join(
    f"SELECT ut_co, ut, {y} AS year, total{y} AS total FROM panel WHERE ordem = 1" for y in _YEARS) + """),
shares AS (
  SELECT ut_co, ut, CAST(year AS INTEGER) AS year,
         100.0 * total / NULLIF(sum(total) OVER (PARTITION BY year), 0) AS share FROM mun)"""

SHARE_OF_PARENT_SQL = f"""WITH {SHARES_CTE}
SELECT * FROM shares
UNION ALL
SELECT NULL, 'Total', year, coalesce(sum(share), 0.0) FROM shares GROUP BY year"""

UNIT_SET_SHARE_SQL = f"""WITH {PANEL_CTE}, {REGISTER_CODES_CTE},
members AS (SELECT 'hot' AS set_name, CAST(1100015 AS BIGINT) AS ut_co
            UNION SELECT 'micro_11001', munic_co FROM reg WHERE micro_co = 11001),
sets(set_name) AS (VALUES ('hot'), ('micro_11001')),
years(year) AS (VALUES (1970), (2022)),
vals AS (SELECT m.set_name, y.year, CASE y.year WHEN 1970 THEN p.total1970 ELSE p.total2022 END AS total
         FROM members m JOIN panel p ON p.ut_co = m.ut_co AND p.ordem = 1 CROSS JOIN years y),
sums AS (SELECT set_name, year, CASE WHEN count(total) = count(*) THEN sum(total) END AS s
         FROM vals GROUP BY set_name, year),
region AS (SELECT 1970 AS year, total1970 AS t FROM panel WHERE ordem = 2 AND ut_co = 1101
           UNION ALL SELECT 2022, total2022 FROM panel WHERE ordem = 2 AND ut_co = 1101)
SELECT s.set_name, CAST(y.year AS INTEGER) AS year, CAST(u.s AS DOUBLE) / NULLIF(r.t, 0) AS share
FROM sets s CROSS JOIN years y
LEFT JOIN sums u ON u.set_name = s.set_name AND u.year = y.year
LEFT JOIN region r ON r.year = y.year"""

POPULATION_BY_RESIDENCE_SQL = f"""WITH {REGISTER_CODES_CTE}, {MUNICIPAL_SERIES_CTE},
s AS (SELECT * FROM series WHERE code IN (SELECT munic_co FROM reg WHERE meso_co = 1101)),
labels(sit, label, ordem) AS (VALUES ('urb', 'Urbana', 1), ('rur', 'Rural', 2), ('total', 'Total', 3))
SELECT l.label AS sit, l.ordem,
""" + ",\n".join(
    f"  CAST(coalesce((SELECT sum(pop) FROM s WHERE s.sit = l.sit AND s.ano = {y}), 0) AS BIGINT) AS pop_{y}"
    for y in _YEARS[:-1]) + """,
  CASE WHEN l.sit = 'total' THEN CAST(coalesce((SELECT sum(pop) FROM s WHERE s.sit = 'total' AND s.ano = 2022), 0) AS BIGINT) END AS pop_2022
FROM labels l"""

CENSUS_REPORT_FIGURES_SQL = f"""WITH r AS ({POPULATION_BY_RESIDENCE_SQL}),
f AS (SELECT
  (SELECT pop_1970 FROM r WHERE sit = 'Total') AS pop1970,
  (SELECT pop_2010 FROM r WHERE sit = 'Total') AS pop2010,
  (SELECT pop_2022 FROM r WHERE sit = 'Total') AS pop2022,
  (SELECT pop_2000 FROM r WHERE sit = 'Urbana') AS urban2000,
  (SELECT pop_2010 FROM r WHERE sit = 'Urbana') AS urban2010,
  (SELECT pop_2000 FROM r WHERE sit = 'Rural') AS rur2000,
  (SELECT pop_2010 FROM r WHERE sit = 'Rural') AS rur2010)
SELECT *, pop2022 - pop1970 AS diff_1, pop2022 - pop2010 AS diff_2,
       urban2010 - urban2000 AS diff_3, rur2010 - rur2000 AS diff_4 FROM f"""


def _br_int(col: str) -> str:
    return f"coalesce(replace(format('{{:,}}', {col}), ',', '.'), '...')"


def _br_pct(expr: str, decimals: int) -> str:
    r = f"round_even({expr}, {decimals})"
    r = f"(CASE WHEN {r} = 0 THEN 0.0 ELSE {r} END)"
    return (f"coalesce(translate(format('{{:,.{decimals}f}}', {r}), ',.', '.,') || '%', '...')")


FORMATTED_POPULATION_TABLE_SQL = f"""WITH {PANEL_CTE}
SELECT CAST(row_number() OVER (ORDER BY ordem, ut_co) AS INTEGER) AS position, ut_co, ordem, ut,
  {", ".join(f"{_br_int(f'total{y}')} AS c{y}" for y in _YEARS)}
FROM panel"""

FORMATTED_GROWTH_TABLE_SQL = f"""WITH {GROWTH_CTE}
SELECT ut_co, ordem, ut,
  {", ".join(f"{_br_pct(f'100 * gr{a}_{b}', 2)} AS p{a}_{b}" for a, b, _ in _PERIODS)}
FROM growth"""

FORMATTED_SHARE_TABLE_SQL = f"""WITH s AS ({SHARE_OF_PARENT_SQL})
SELECT ut_co, ut,
  {", ".join(f"{_br_pct(f'max(share) FILTER (WHERE year = {y})', 1)} AS s{y}" for y in _YEARS)}
FROM s GROUP BY ut_co, ut"""

FORMATTED_URBANIZATION_TABLE_SQL = f"""WITH {PANEL_CTE}
SELECT ut_co, ordem, ut,
  {", ".join(f"{_br_pct(f'100.0 * urb{y} / NULLIF(total{y}, 0)', 1)} AS u{y}" for y in _YEARS)}
FROM panel"""
