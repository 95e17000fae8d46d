"""SQL statements (DuckDB dialect) for the age-sex export jobs."""

from __future__ import annotations

from terrastat.functions.categories import age_group_labels


def _int(text: str, cast: str) -> str:
    """Text to integer only when the whole (trimmed) text is an integer."""
    return f"CASE WHEN regexp_full_match(trim({text}), '[+-]?[0-9]+') THEN TRY_CAST(trim({text}) AS {cast}) END"


# Typed records of the framed exports: data lines between preamble and the
# first 'Fonte:' line, parsed as CSV with "" escapes inside quoted fields.
RECORDS_CTE = f"""lines AS (
  SELECT file_name, line_no, line,
    CASE WHEN starts_with(file_name, 'censos_1970_2010_') THEN 'historic'
         WHEN starts_with(file_name, 'censo_2022_') THEN 'latest'
         WHEN starts_with(file_name, 'pop_munic_idade_total_') THEN 'totals' END AS kind
  FROM age_sex_lines),
known AS (
  SELECT *, CASE kind WHEN 'latest' THEN 3 ELSE 4 END AS pre,
            CASE kind WHEN 'latest' THEN 7 ELSE 6 END AS nf
  FROM lines WHERE kind IS NOT NULL),
footers AS (SELECT file_name, min(line_no) AS footer FROM known WHERE contains(line, 'Fonte:') GROUP BY file_name),
framed AS (
  SELECT k.* FROM known k LEFT JOIN footers f USING (file_name)
  WHERE k.line_no > k.pre AND (f.footer IS NULL OR k.line_no < f.footer)),
split AS (
  SELECT *, list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
      lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE NULLIF(x, '') END) AS fl
  FROM framed),
typed AS (
  SELECT file_name, line_no, kind, nf, len(fl) AS n_found, fl[1] AS c, fl[2] AS munic_no,
    CASE WHEN kind = 'latest' THEN fl[4] ELSE fl[3] END AS grid,
    CASE WHEN kind = 'latest' THEN fl[5] ELSE fl[4] END AS a,
    CASE WHEN kind = 'latest' THEN fl[6] ELSE fl[5] END AS sex,
    CASE WHEN kind = 'latest' THEN fl[7] ELSE fl[6] END AS p
  FROM split),
records AS (
  SELECT file_name, line_no, kind, {_int('c', 'BIGINT')} AS munic_co, munic_no, grid,
         {_int('a', 'INTEGER')} AS ano, sex, {_int('p', 'BIGINT')} AS pop
  FROM typed
  WHERE n_found = nf AND {_int('c', 'BIGINT')} IS NOT NULL AND {_int('a', 'INTEGER')} IS NOT NULL)"""

AGE_EXPORT_RECORDS_SQL = f"WITH {RECORDS_CTE} SELECT * FROM records"

HARMONIZED_CTE = RECORDS_CTE + """,
short AS (
  SELECT munic_co, ano, sex, pop,
         replace(replace(replace(grid, ' a ', '-'), ' anos', ''), ' ou mais', '+') AS g
  FROM records WHERE kind IN ('historic', 'latest')),
harm AS (
  SELECT munic_co, ano, sex,
         CASE WHEN g IN ('80-84', '85-89', '90-94', '95-99', '100+') THEN '80+' ELSE g END AS grid,
         CAST(coalesce(sum(pop), 0) AS BIGINT) AS pop
  FROM short GROUP BY ALL)"""

HARMONIZE_AGE_LABELS_SQL = f"WITH {HARMONIZED_CTE} SELECT munic_co, ano, sex, grid, pop FROM harm"

REDISTRIBUTED_CTE = HARMONIZED_CTE + """,
grp AS (
  SELECT munic_co, ano, sex,
         coalesce(sum(pop) FILTER (WHERE grid = 'Idade ignorada'), 0) AS ign,
         coalesce(sum(pop) FILTER (WHERE grid IS DISTINCT FROM 'Idade ignorada'), 0) AS total
  FROM harm WHERE ano < 2022 GROUP BY munic_co, ano, sex),
redistributed AS (
  SELECT h.munic_co, h.ano, h.sex, h.grid,
         CASE WHEN g.total > 0 THEN h.pop + g.ign * h.pop / g.total ELSE CAST(h.pop AS DOUBLE) END AS pop
  FROM harm h JOIN grp g ON g.munic_co = h.munic_co AND g.ano = h.ano AND g.sex IS NOT DISTINCT FROM h.sex
  WHERE h.ano < 2022 AND h.grid IS DISTINCT FROM 'Idade ignorada')"""

REDISTRIBUTE_UNKNOWN_AGE_SQL = f"WITH {REDISTRIBUTED_CTE} SELECT * FROM redistributed"

_LEVELS = "[" + ", ".join(f"'{g}'" for g in age_group_labels()) + "]"

STRUCTURE_INPUT_CTE = REDISTRIBUTED_CTE + f""",
stacked AS (
  SELECT munic_co, ano, sex, grid, pop FROM redistributed
  UNION ALL SELECT munic_co, ano, sex, grid, CAST(pop AS DOUBLE) FROM harm WHERE ano = 2022),
ordered AS (
  SELECT munic_co, ano, sex, pop,
         CASE WHEN list_position({_LEVELS}, grid) > 0 THEN grid END AS grid,
         CAST(CASE WHEN list_position({_LEVELS}, grid) > 0 THEN list_position({_LEVELS}, grid) END AS INTEGER) AS grid_ord
  FROM stacked),
reg AS (SELECT munic_co, any_value(meso_co) AS meso_co, any_value(uf_co) AS uf_co
        FROM territory_register GROUP BY munic_co)"""

STRUCTURE_CTE = STRUCTURE_INPUT_CTE + """,
structure AS (
  SELECT CAST(1101 AS BIGINT) AS meso_co, ano, grid, grid_ord, sex, sum(pop) AS pop
  FROM ordered WHERE munic_co IN (SELECT munic_co FROM reg WHERE meso_co = 1101)
  GROUP BY ano, grid, grid_ord, sex)"""

AGE_SEX_STRUCTURE_SQL = f"WITH {STRUCTURE_CTE} SELECT * FROM structure"

AGE_PYRAMID_SQL = f"""WITH {STRUCTURE_CTE}
SELECT meso_co, ano, grid, grid_ord, sex,
  CASE WHEN sex = 'Homens' THEN -1 ELSE 1 END * pop / NULLIF(sum(pop) OVER (PARTITION BY meso_co, ano), 0) AS rel
FROM structure"""

ALL_MUNICIPALITIES_CTE = STRUCTURE_INPUT_CTE + """,
units AS (
  SELECT 'municipality' AS level, o.munic_co AS unit_code, o.ano, o.grid, o.grid_ord, o.sex, o.pop
  FROM ordered o JOIN reg r ON r.munic_co = o.munic_co
  UNION ALL
  SELECT 'state', r.uf_co, o.ano, o.grid, o.grid_ord, o.sex, o.pop
  FROM ordered o JOIN reg r ON r.munic_co = o.munic_co),
all_units AS (
  SELECT level, CAST(unit_code AS BIGINT) AS unit_code, ano, grid, grid_ord, sex, sum(pop) AS pop
  FROM units GROUP BY level, unit_code, ano, grid, grid_ord, sex)"""

AGE_STRUCTURE_ALL_MUNICIPALITIES_SQL = f"WITH {ALL_MUNICIPALITIES_CTE} SELECT * FROM all_units"

AGE_PYRAMID_ALL_STATES_SQL = f"""WITH {ALL_MUNICIPALITIES_CTE}
SELECT unit_code, ano, grid, grid_ord, sex,
  CASE WHEN sex = 'Homens' THEN -1 ELSE 1 END * pop
    / NULLIF(sum(pop) OVER (PARTITION BY unit_code, ano), 0) AS rel
FROM all_units WHERE level = 'state'"""

AGE_TABLE_BY_SEX_SQL = f"""WITH {RECORDS_CTE},
t AS (
  SELECT munic_co, ano, sex, pop,
         CAST(NULLIF(regexp_extract(grid, '^([0-9]+)', 1), '') AS INTEGER) AS lower_bound
  FROM records
  WHERE kind = 'totals' AND grid IS DISTINCT FROM 'Total'
    AND munic_co IN (SELECT munic_co FROM territory_register WHERE meso_co = 1101)),
n AS (SELECT *, CASE WHEN lower_bound >= 80 THEN 80 ELSE lower_bound END AS grid_num FROM t)
SELECT munic_co, ano, grid_num,
  CASE WHEN grid_num = 80 THEN '80+' WHEN grid_num IS NOT NULL THEN printf('%02d-%02d', grid_num, grid_num + 4) END AS grid_str,
  CAST(CASE WHEN count(*) FILTER (WHERE sex = 'Homens') > 0
            THEN coalesce(sum(pop) FILTER (WHERE sex = 'Homens'), 0) END AS BIGINT) AS homens,
  CAST(CASE WHEN count(*) FILTER (WHERE sex = 'Mulheres') > 0
            THEN coalesce(sum(pop) FILTER (WHERE sex = 'Mulheres'), 0) END AS BIGINT) AS mulheres
FROM n GROUP BY munic_co, ano, grid_num"""

AGE_TOTAL_CONSISTENCY_SQL = f"""WITH {RECORDS_CTE},
s AS (
  SELECT munic_co, ano, sex,
    CAST(sum(pop) FILTER (WHERE grid = 'Total') AS BIGINT) AS published,
    CAST(coalesce(sum(pop) FILTER (WHERE grid IS DISTINCT FROM 'Total'), 0) AS BIGINT) AS groups,
    count(*) FILTER (WHERE pop IS NULL) AS n_missing
  FROM records WHERE kind = 'totals' GROUP BY munic_co, ano, sex)
SELECT *, published - groups AS diff FROM s"""
