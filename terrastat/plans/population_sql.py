"""SQL statements (DuckDB dialect) stating what the population jobs return.

Each constant reads the input tables as views named after them and is an
independent statement of a job's result, used by the tests.
"""

from __future__ import annotations

_WIDE_MEASURES = ", ".join(f"{s}_{y}" for y in (1970, 1980, 1991, 2000, 2010)
                           for s in ("total", "urb", "rur"))

# One row per registered municipality code with its parents' codes.
REGISTER_CODES_CTE = """reg AS (
  SELECT munic_co, any_value(micro_co) AS micro_co, any_value(meso_co) AS meso_co,
         any_value(imed_co) AS imed_co, any_value(inter_co) AS inter_co, any_value(uf_co) AS uf_co
  FROM territory_register GROUP BY munic_co)"""

# Municipal series of both vintages: distinct source rows, cells summed per code.
MUNICIPAL_SERIES_CTE = f"""wide_mu AS (
  SELECT DISTINCT * FROM population_wide WHERE level = 'MU' AND code IS NOT NULL),
wide_long AS (
  SELECT code, CAST(split_part(measure, '_', 2) AS INTEGER) AS ano,
         split_part(measure, '_', 1) AS sit, pop
  FROM wide_mu UNPIVOT INCLUDE NULLS (pop FOR measure IN ({_WIDE_MEASURES}))),
series AS (
  SELECT code, ano, sit, CAST(sum(pop) AS BIGINT) AS pop FROM wide_long GROUP BY code, ano, sit
  UNION ALL
  SELECT code, 2022 AS ano, 'total' AS sit, CAST(sum(pop) AS BIGINT) AS pop
  FROM (SELECT DISTINCT level, code, name, pop FROM population_latest
        WHERE level = 'MU' AND code IS NOT NULL)
  GROUP BY code)"""

CENSUS_SERIES_ALL_SQL = f"""WITH {REGISTER_CODES_CTE}, {MUNICIPAL_SERIES_CTE}
SELECT code AS munic_co, code // 100000 AS uf, ano, sit, pop
FROM series WHERE code IN (SELECT munic_co FROM reg)"""

CENSUS_SERIES_FOCUS_SQL = f"""WITH {REGISTER_CODES_CTE}, {MUNICIPAL_SERIES_CTE}
SELECT code AS munic_co, code // 100000 AS uf, ano, sit, pop
FROM series WHERE code IN (SELECT munic_co FROM reg WHERE meso_co = 1101)"""

# Every level of the register: municipalities keep NULL, parents count it as 0.
ROLLUP_CTE = f"""{REGISTER_CODES_CTE}, {MUNICIPAL_SERIES_CTE},
facts AS (SELECT s.ano AS year, s.sit, s.pop, r.* FROM series s JOIN reg r ON s.code = r.munic_co),
levels AS (
  SELECT 'municipality' AS level, munic_co AS unit_code, year, sit, pop FROM facts
  UNION ALL SELECT 'micro', micro_co, year, sit, pop FROM facts
  UNION ALL SELECT 'meso', meso_co, year, sit, pop FROM facts
  UNION ALL SELECT 'imed', imed_co, year, sit, pop FROM facts
  UNION ALL SELECT 'inter', inter_co, year, sit, pop FROM facts
  UNION ALL SELECT 'state', uf_co, year, sit, pop FROM facts
  UNION ALL SELECT 'country', 1, year, sit, pop FROM facts),
rollup AS (
  SELECT level, CAST(unit_code AS BIGINT) AS unit_code, CAST(year AS INTEGER) AS year, sit,
         CAST(CASE WHEN level = 'municipality' THEN sum(pop) ELSE coalesce(sum(pop), 0) END AS BIGINT) AS pop
  FROM levels GROUP BY level, unit_code, year, sit)"""

TERRITORIAL_ROLLUP_SQL = f"WITH {ROLLUP_CTE} SELECT * FROM rollup"

_PANEL_CELLS = ",\n  ".join(
    [f"max(pop) FILTER (WHERE sit = '{s}' AND year = {y}) AS {s}{y}"
     for y in (1970, 1980, 1991, 2000, 2010) for s in ("total", "urb", "rur")]
    + ["max(pop) FILTER (WHERE sit = 'total' AND year = 2022) AS total2022"])

TERRITORIAL_PANEL_ALL_SQL = f"""WITH {ROLLUP_CTE}
SELECT level, unit_code,
  CASE level WHEN 'municipality' THEN 1 WHEN 'micro' THEN 2 WHEN 'meso' THEN 3 WHEN 'imed' THEN 4
             WHEN 'inter' THEN 5 WHEN 'state' THEN 6 WHEN 'country' THEN 7 END AS ordem,
  {_PANEL_CELLS}
FROM rollup GROUP BY level, unit_code"""

# Period lengths between census reference dates, in years.
_PERIODS = [(1970, 1980, "10.0"), (1980, 1991, "11.0"), (1991, 2000, "(8 + 335.0 / 366)"),
            (2000, 2010, "10.0"), (2010, 2022, "12.0")]

INTERCENSAL_GROWTH_ALL_UNITS_SQL = f"""WITH {ROLLUP_CTE},
p AS (SELECT level, unit_code,
        {", ".join(f"max(pop) FILTER (WHERE year = {y}) AS p{y}" for y in (1970, 1980, 1991, 2000, 2010, 2022))}
      FROM rollup WHERE sit = 'total' GROUP BY level, unit_code)
""" + "\nUNION ALL\n".join(
    f"SELECT level, unit_code, '{a}-{b}' AS period, "
    f"CASE WHEN p{a} > 0 AND p{b} > 0 THEN ln(CAST(p{b} AS DOUBLE) / p{a}) / {t} END AS rate FROM p"
    for a, b, t in _PERIODS)

URBANIZATION_ALL_UNITS_SQL = f"""WITH {ROLLUP_CTE}
SELECT level, unit_code, year,
  CAST(max(pop) FILTER (WHERE sit = 'urb') AS DOUBLE)
    / NULLIF(max(pop) FILTER (WHERE sit = 'total'), 0) AS rate
FROM rollup WHERE year <= 2010 GROUP BY level, unit_code, year"""

ABSOLUTE_CHANGE_ALL_UNITS_SQL = f"""WITH {ROLLUP_CTE},
pairs(y0, y1) AS (VALUES (1970, 1980), (1980, 1991), (1991, 2000), (2000, 2010), (2010, 2022), (1970, 2022))
SELECT a.level, a.unit_code, a.sit, CAST(p.y0 AS INTEGER) AS y0, CAST(p.y1 AS INTEGER) AS y1,
       b.pop - a.pop AS change
FROM rollup a JOIN pairs p ON a.year = p.y0
JOIN rollup b ON b.level = a.level AND b.unit_code = a.unit_code AND b.sit = a.sit AND b.year = p.y1"""

RECONCILE_PARENT_TOTALS_SQL = f"""WITH {MUNICIPAL_SERIES_CTE},
wide_parents AS (SELECT DISTINCT * FROM population_wide WHERE level IN ('UF', 'BR')),
parents AS (
  SELECT level, code, CAST(split_part(measure, '_', 2) AS INTEGER) AS year,
         split_part(measure, '_', 1) AS sit, published
  FROM wide_parents UNPIVOT INCLUDE NULLS (published FOR measure IN ({_WIDE_MEASURES}))),
kids AS (SELECT code, ano, sit, sum(pop) AS pop FROM wide_long GROUP BY code, ano, sit),
with_sum AS (
  SELECT p.*, CAST(coalesce((SELECT sum(k.pop) FROM kids k WHERE k.ano = p.year AND k.sit = p.sit
                                AND (p.level = 'BR' OR k.code // 100000 = p.code)), 0) AS BIGINT) AS children_sum
  FROM parents p)
SELECT level, code, year, sit, published, children_sum, published - children_sum AS diff,
       CASE WHEN level = 'UF' THEN children_sum ELSE published END AS reconciled
FROM with_sum"""

POPULATION_EXTRACT_VALIDATION_SQL = """WITH known AS (SELECT DISTINCT munic_co AS code FROM territory_register),
wide AS (SELECT level, code FROM population_wide),
latest AS (SELECT level, code FROM population_latest),
res AS (SELECT code FROM residence_latest)
SELECT 'population_wide' AS source, 'unknown_code' AS issue, code, count(*) AS n FROM wide
  WHERE level = 'MU' AND code IS NOT NULL AND code NOT IN (SELECT code FROM known) GROUP BY code
UNION ALL SELECT 'population_latest', 'unknown_code', code, count(*) FROM latest
  WHERE level = 'MU' AND code IS NOT NULL AND code NOT IN (SELECT code FROM known) GROUP BY code
UNION ALL SELECT 'residence_latest', 'unknown_code', code, count(*) FROM res
  WHERE code > 99999 AND code NOT IN (SELECT code FROM known) GROUP BY code
UNION ALL SELECT 'population_wide', 'null_code', NULL, count(*) FROM wide WHERE code IS NULL HAVING count(*) > 0
UNION ALL SELECT 'population_latest', 'null_code', NULL, count(*) FROM latest WHERE code IS NULL HAVING count(*) > 0
UNION ALL SELECT 'residence_latest', 'null_code', NULL, count(*) FROM res WHERE code IS NULL HAVING count(*) > 0
UNION ALL SELECT 'population_wide', 'missing_municipality', code, 0 FROM known
  WHERE code NOT IN (SELECT code FROM wide WHERE level = 'MU' AND code IS NOT NULL)
UNION ALL SELECT 'population_latest', 'missing_municipality', code, 0 FROM known
  WHERE code NOT IN (SELECT code FROM latest WHERE level = 'MU' AND code IS NOT NULL)
UNION ALL SELECT 'residence_latest', 'missing_municipality', code, 0 FROM known
  WHERE code NOT IN (SELECT code FROM res WHERE code IS NOT NULL)"""

GROWTH_RANKING_BY_STATE_SQL = INTERCENSAL_GROWTH_ALL_UNITS_SQL.replace(
    "WITH ", "WITH growth AS (WITH ", 1) + """),
states AS (SELECT munic_co, any_value(uf_co) AS uf_co FROM territory_register GROUP BY munic_co),
means AS (SELECT unit_code, avg(rate) AS mean_rate, CAST(count(*) AS INTEGER) AS n_periods
          FROM growth WHERE level = 'municipality' AND rate IS NOT NULL GROUP BY unit_code)
SELECT s.uf_co, m.unit_code, m.mean_rate, m.n_periods,
  CAST(row_number() OVER (PARTITION BY s.uf_co ORDER BY m.mean_rate DESC, m.unit_code) AS INTEGER) AS rank_in_state
FROM means m JOIN states s ON s.munic_co = m.unit_code"""

MUNICIPAL_SHARE_OF_REGION_ALL_SQL = f"""WITH {ROLLUP_CTE},
shares AS (
  SELECT r.meso_co, m.unit_code AS munic_co, m.year,
         100.0 * m.pop / NULLIF(g.pop, 0) AS share
  FROM rollup m JOIN reg r ON r.munic_co = m.unit_code
  JOIN rollup g ON g.level = 'meso' AND g.unit_code = r.meso_co AND g.year = m.year AND g.sit = 'total'
  WHERE m.level = 'municipality' AND m.sit = 'total')
SELECT * FROM shares
UNION ALL
SELECT meso_co, NULL, year, coalesce(sum(share), 0.0) FROM shares GROUP BY meso_co, year"""
