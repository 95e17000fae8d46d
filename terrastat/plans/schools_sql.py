"""SQL statements (DuckDB dialect) for the school census jobs."""

from __future__ import annotations

from terrastat.plans.territory_sql import CLEAN_REGISTER_CTE, clean

# Newest revision of each school-year.
LATEST_CTE = """latest AS (
  SELECT * FROM school_microdata
  WHERE CO_ENTIDADE IS NOT NULL AND NU_ANO_CENSO IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CO_ENTIDADE, NU_ANO_CENSO ORDER BY TS_ATUALIZACAO DESC) = 1)"""

ADDRESS = ("replace(replace(replace(replace(CASE WHEN NU_ENDERECO IS NULL THEN DS_ENDERECO "
           "ELSE DS_ENDERECO || ', ' || NU_ENDERECO END, 'S/NO', ''), 'S/N', ''), 'SN', ''), 'º', '')")
DERIVED = f"""100.0 * QT_SALAS_UTILIZA_CLIMATIZADAS / NULLIF(QT_SALAS_UTILIZADAS, 0) AS PROP_SALAS_CLIMATIZADAS,
  100.0 * QT_SALAS_UTILIZADAS_ACESSIVEIS / NULLIF(QT_SALAS_UTILIZADAS, 0) AS PROP_SALAS_ACESSIVEIS,
  CAST(CASE WHEN QT_DESKTOP_ALUNO = 88888 THEN 0 ELSE QT_DESKTOP_ALUNO END
     + CASE WHEN QT_COMP_PORTATIL_ALUNO = 88888 THEN 0 ELSE QT_COMP_PORTATIL_ALUNO END
     + CASE WHEN QT_TABLET_ALUNO = 88888 THEN 0 ELSE QT_TABLET_ALUNO END AS INTEGER) AS QT_COMP_TABLET,
  {ADDRESS} AS endereco"""

SCHOOL_CENSUS_UPSERT_SQL = f"WITH {LATEST_CTE} SELECT * FROM latest"

SCHOOL_REGISTER_ALL_YEARS_SQL = f"""WITH {LATEST_CTE}
SELECT CO_ENTIDADE, NU_ANO_CENSO, CO_MUNICIPIO, {DERIVED}
FROM latest WHERE TP_SITUACAO_FUNCIONAMENTO = 1"""

REGISTER_COLUMNS = """NU_ANO_CENSO, NO_REGIAO, CO_REGIAO, NO_UF, SG_UF, CO_UF, NO_MUNICIPIO, CO_MUNICIPIO,
  NO_MESORREGIAO, CO_MESORREGIAO, NO_MICRORREGIAO, CO_MICRORREGIAO, NO_ENTIDADE, CO_ENTIDADE,
  TP_DEPENDENCIA, TP_CATEGORIA_ESCOLA_PRIVADA, TP_LOCALIZACAO, TP_LOCALIZACAO_DIFERENCIADA, DS_ENDERECO,
  NU_ENDERECO, DS_COMPLEMENTO, NO_BAIRRO, CO_CEP, NU_DDD, NU_TELEFONE, IN_VINCULO_SECRETARIA_EDUCACAO,
  IN_AGUA_POTAVEL, IN_ENERGIA_REDE_PUBLICA, IN_ESGOTO_REDE_PUBLICA, IN_LIXO_SERVICO_COLETA, IN_BIBLIOTECA,
  IN_LABORATORIO_CIENCIAS, IN_LABORATORIO_INFORMATICA, IN_QUADRA_ESPORTES, IN_REFEITORIO,
  IN_ACESSIBILIDADE_RAMPAS, IN_BANHEIRO_PNE, IN_INTERNET, IN_INTERNET_ALUNOS, IN_BANDA_LARGA,
  QT_SALAS_EXISTENTES, QT_SALAS_UTILIZADAS, QT_PROF_ADMINISTRATIVOS, QT_MAT_BAS, QT_MAT_INF, QT_MAT_FUND,
  QT_MAT_MED, QT_DOC_BAS, QT_TUR_BAS"""

REGISTER_CTE = f"""focus_latest AS (
  SELECT * FROM school_microdata
  WHERE NU_ANO_CENSO = 2021 AND CO_MESORREGIAO = 1101 AND CO_ENTIDADE IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY CO_ENTIDADE ORDER BY TS_ATUALIZACAO DESC) = 1),
register AS (
  SELECT {REGISTER_COLUMNS}, {DERIVED}
  FROM focus_latest WHERE TP_SITUACAO_FUNCIONAMENTO = 1)"""

SCHOOL_REGISTER_BUILD_SQL = f"WITH {REGISTER_CTE} SELECT * FROM register"

SCHOOL_DICTIONARY_EXTEND_SQL = f"""WITH {REGISTER_CTE},
cols AS (SELECT unnest(['{"', '".join(c.strip() for c in REGISTER_COLUMNS.replace(chr(10), "").split(","))}',
                        'PROP_SALAS_CLIMATIZADAS', 'PROP_SALAS_ACESSIVEIS', 'QT_COMP_TABLET', 'endereco']) AS var)
SELECT n, var, description, tipo, tam, categorias FROM school_dictionary WHERE var IN (SELECT var FROM cols)
UNION ALL SELECT NULL, 'PROP_SALAS_CLIMATIZADAS', 'Proporção de salas climatizadas (%)', 'Num', NULL, NULL
UNION ALL SELECT NULL, 'PROP_SALAS_ACESSIVEIS', 'Proporção de salas acessíveis (%)', 'Num', NULL, NULL
UNION ALL SELECT NULL, 'QT_COMP_TABLET', 'Quantidade de computadores ou tablets para uso dos alunos', 'Num', NULL, NULL
UNION ALL SELECT NULL, 'endereco', 'Endereço', 'Char', NULL, NULL"""

BEST_MATCH_CTE = """best AS (
  SELECT street, city, state, postalcode, lat, long FROM gazetteer
  QUALIFY row_number() OVER (PARTITION BY street, city, state, postalcode
                             ORDER BY importance DESC, lat, long) = 1)"""

SCHOOL_GEOCODE_SQL = f"""WITH {REGISTER_CTE}, {BEST_MATCH_CTE}
SELECT r.CO_ENTIDADE, r.endereco, b.lat, b.long
FROM register r LEFT JOIN best b
  ON b.street IS NOT DISTINCT FROM r.endereco AND b.city IS NOT DISTINCT FROM r.NO_MUNICIPIO
 AND b.state IS NOT DISTINCT FROM r.NO_UF AND b.postalcode IS NOT DISTINCT FROM r.CO_CEP"""

GEOCODE_MATCH_RATE_SQL = f"""WITH {LATEST_CTE},
reg AS (SELECT CO_MUNICIPIO, NU_ANO_CENSO, NO_MUNICIPIO, NO_UF, CO_CEP, {ADDRESS} AS endereco
        FROM latest WHERE TP_SITUACAO_FUNCIONAMENTO = 1),
flag AS (
  SELECT r.*, EXISTS (SELECT 1 FROM gazetteer g
    WHERE g.street IS NOT DISTINCT FROM r.endereco AND g.city IS NOT DISTINCT FROM r.NO_MUNICIPIO
      AND g.state IS NOT DISTINCT FROM r.NO_UF AND g.postalcode IS NOT DISTINCT FROM r.CO_CEP) AS hit
  FROM reg r)
SELECT CO_MUNICIPIO, NU_ANO_CENSO, count(*) AS n_schools, count(*) FILTER (WHERE hit) AS n_matched,
       count(*) FILTER (WHERE hit) / count(*) AS match_rate
FROM flag GROUP BY CO_MUNICIPIO, NU_ANO_CENSO"""

SCHOOL_ADDRESS_IDS_SQL = f"""WITH a AS (
  SELECT {ADDRESS} AS endereco, NO_MUNICIPIO, NO_UF, CO_CEP, min(CO_ENTIDADE) AS first_school,
         count(DISTINCT CO_ENTIDADE) AS n_schools
  FROM school_microdata GROUP BY ALL)
SELECT row_number() OVER (ORDER BY endereco NULLS LAST, NO_MUNICIPIO NULLS LAST, NO_UF NULLS LAST,
                                   CO_CEP NULLS LAST) AS address_id, *
FROM a"""

SCHOOL_INDICATORS_BY_MUNICIPALITY_SQL = f"""WITH {LATEST_CTE},
a AS (SELECT *, {DERIVED} FROM latest WHERE TP_SITUACAO_FUNCIONAMENTO = 1)
SELECT CO_MUNICIPIO, NU_ANO_CENSO, count(*) AS n_schools,
  CAST(coalesce(sum(QT_SALAS_UTILIZADAS), 0) AS BIGINT) AS rooms_used,
  100.0 * sum(QT_SALAS_UTILIZA_CLIMATIZADAS) FILTER (WHERE QT_SALAS_UTILIZA_CLIMATIZADAS IS NOT NULL AND QT_SALAS_UTILIZADAS IS NOT NULL)
    / NULLIF(sum(QT_SALAS_UTILIZADAS) FILTER (WHERE QT_SALAS_UTILIZA_CLIMATIZADAS IS NOT NULL AND QT_SALAS_UTILIZADAS IS NOT NULL), 0)
    AS pct_climatizadas,
  100.0 * sum(QT_SALAS_UTILIZADAS_ACESSIVEIS) FILTER (WHERE QT_SALAS_UTILIZADAS_ACESSIVEIS IS NOT NULL AND QT_SALAS_UTILIZADAS IS NOT NULL)
    / NULLIF(sum(QT_SALAS_UTILIZADAS) FILTER (WHERE QT_SALAS_UTILIZADAS_ACESSIVEIS IS NOT NULL AND QT_SALAS_UTILIZADAS IS NOT NULL), 0)
    AS pct_acessiveis,
  CAST(sum(QT_COMP_TABLET) AS BIGINT) AS devices
FROM a GROUP BY CO_MUNICIPIO, NU_ANO_CENSO"""

SCHOOLS_UNKNOWN_MUNICIPALITY_SQL = f"""WITH {CLEAN_REGISTER_CTE},
reg AS (SELECT munic_co, any_value(munic_no) AS munic_no, any_value(meso_co) AS meso_co,
               any_value(meso_no) AS meso_no FROM (SELECT DISTINCT * FROM clean) GROUP BY munic_co),
s AS (SELECT CO_MUNICIPIO, CO_MESORREGIAO, {clean('NO_MUNICIPIO')} AS no_mun,
             {clean('NO_MESORREGIAO')} AS no_meso FROM school_microdata),
j AS (SELECT s.*, r.munic_co IS NOT NULL AS known, r.munic_no, r.meso_co, r.meso_no
      FROM s LEFT JOIN reg r ON r.munic_co = s.CO_MUNICIPIO)
SELECT CO_MUNICIPIO, 'unknown' AS issue, count(*) AS n_rows FROM j WHERE NOT known GROUP BY CO_MUNICIPIO
UNION ALL SELECT CO_MUNICIPIO, 'name_mismatch', count(*) FROM j
  WHERE known AND no_mun IS DISTINCT FROM munic_no GROUP BY CO_MUNICIPIO
UNION ALL SELECT CO_MUNICIPIO, 'meso_mismatch', count(*) FROM j
  WHERE known AND (CO_MESORREGIAO IS DISTINCT FROM meso_co OR no_meso IS DISTINCT FROM meso_no)
  GROUP BY CO_MUNICIPIO"""
