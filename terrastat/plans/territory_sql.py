"""SQL statements (DuckDB dialect) for the territorial register jobs."""

from __future__ import annotations

_TRIM = "regexp_replace({}, '^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')"


def clean(col: str) -> str:
    """Trimmed (any Unicode white space) and NFC-normalised text."""
    return "nfc_normalize(" + _TRIM.format(col) + ")"


CLEAN_REGISTER_CTE = f"""clean AS (
  SELECT uf_co, {clean('uf_no')} AS uf_no, inter_co, {clean('inter_no')} AS inter_no,
         imed_co, {clean('imed_nm')} AS imed_nm, meso_co, {clean('meso_no')} AS meso_no,
         micro_co, {clean('micro_no')} AS micro_no, munic_co5, munic_co, {clean('munic_no')} AS munic_no
  FROM territory_register)"""

TERRITORY_REGISTER_LOAD_SQL = f"WITH {CLEAN_REGISTER_CTE} SELECT DISTINCT * FROM clean"

_NAME_CHECKS = [("uf", "uf_co", "uf_no"), ("meso", "meso_co", "meso_no"), ("micro", "micro_co", "micro_no"),
                ("inter", "inter_co", "inter_no"), ("imed", "imed_co", "imed_nm"),
                ("munic", "munic_co", "munic_no")]

REGISTER_HIERARCHY_CHECK_SQL = f"WITH {CLEAN_REGISTER_CTE},\n" + """parents AS (
  SELECT micro_co AS code, count(*) AS n, count(DISTINCT meso_co) AS d FROM clean GROUP BY micro_co
  UNION ALL
  SELECT imed_co, count(*), count(DISTINCT inter_co) FROM clean GROUP BY imed_co),
x AS (SELECT 1)
SELECT 'uf_prefix' AS rule, munic_co AS code, count(*) AS n FROM clean
  WHERE munic_co // 100000 <> uf_co GROUP BY munic_co
UNION ALL SELECT 'code5', munic_co, count(*) FROM clean WHERE munic_co % 100000 <> munic_co5 GROUP BY munic_co
UNION ALL SELECT 'two_parents', code, sum(n) FROM parents WHERE d > 1 GROUP BY code
""" + "".join(
    f"UNION ALL SELECT 'two_names_{lvl}', {code}, count(*) FROM clean GROUP BY {code} "
    f"HAVING count(DISTINCT {name}) > 1\n" for lvl, code, name in _NAME_CHECKS) + """UNION ALL SELECT 'duplicate_row', munic_co, sum(c) FROM (
  SELECT munic_co, count(*) AS c FROM clean
  GROUP BY uf_co, uf_no, inter_co, inter_no, imed_co, imed_nm, meso_co, meso_no, micro_co, micro_no,
           munic_co5, munic_co, munic_no HAVING count(*) > 1) GROUP BY munic_co"""
