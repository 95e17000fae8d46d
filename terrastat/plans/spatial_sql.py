"""SQL statements (DuckDB dialect) for the density map jobs."""

from __future__ import annotations

_TRIM = "regexp_replace(muni_code7, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g')"

CLASS_CTE = """classed AS (
  SELECT cell_id,
    CASE WHEN density IS NULL OR isnan(density) OR density < 0 THEN NULL
         WHEN density < 1 THEN '<1' WHEN density < 5 THEN '1-5' WHEN density < 10 THEN '5-10'
         WHEN density < 25 THEN '10-25' WHEN density < 50 THEN '25-50' WHEN density < 100 THEN '50-100'
         WHEN density < 150 THEN '100-150' ELSE '>150' END AS density_class,
    CAST(CASE WHEN density IS NULL OR isnan(density) OR density < 0 THEN NULL
         WHEN density < 1 THEN 1 WHEN density < 5 THEN 2 WHEN density < 10 THEN 3 WHEN density < 25 THEN 4
         WHEN density < 50 THEN 5 WHEN density < 100 THEN 6 WHEN density < 150 THEN 7 ELSE 8 END AS INTEGER)
      AS class_ord
  FROM density_cells)"""

DENSITY_CLASSES_SQL = f"WITH {CLASS_CTE} SELECT * FROM classed"

DENSITY_CLASS_COUNTS_SQL = f"""WITH {CLASS_CTE}
SELECT density_class, class_ord, count(*) AS n_cells,
       count(*) / (SELECT count(*) FROM classed) AS share
FROM classed GROUP BY density_class, class_ord"""

BOUNDARY_CTE = f"""parsed AS (
  SELECT TRY_CAST({_TRIM} AS DOUBLE) AS v, xmin, ymin, xmax, ymax FROM boundaries),
bounds AS (
  SELECT CAST(v AS BIGINT) AS code, xmin, ymin, xmax, ymax FROM parsed
  WHERE v IS NOT NULL AND NOT isnan(v) AND v = floor(v)
    AND CAST(v AS BIGINT) IN (SELECT munic_co FROM territory_register WHERE meso_co = 1101)),
box AS (SELECT min(xmin) AS xmin, min(ymin) AS ymin, max(xmax) AS xmax, max(ymax) AS ymax,
               count(*) AS n_features FROM bounds)"""

SELECT_FEATURES_SQL = f"""WITH {BOUNDARY_CTE}
SELECT 'boundary' AS layer, code, CAST(NULL AS BIGINT) AS row_id, xmin, ymin, xmax, ymax FROM bounds
UNION ALL
SELECT 'road', NULL, road_id, xmin, ymin, xmax, ymax FROM road_segments WHERE highway = 'trunk'"""

LAYER_EXTENT_SQL = f"WITH {BOUNDARY_CTE} SELECT * FROM box"

_MEETS = "{t}.xmin <= box.xmax AND {t}.xmax >= box.xmin AND {t}.ymin <= box.ymax AND {t}.ymax >= box.ymin"

FEATURES_IN_EXTENT_SQL = f"""WITH {BOUNDARY_CTE}
SELECT 'cell' AS layer, c.cell_id AS feature_id FROM density_cells c, box WHERE {_MEETS.format(t='c')}
UNION ALL
SELECT 'road', r.road_id FROM road_segments r, box WHERE {_MEETS.format(t='r')}"""

DENSITY_MAP_LAYERS_SQL = f"""WITH {BOUNDARY_CTE}, {CLASS_CTE}
SELECT 'cell' AS layer, c.cell_id AS feature_id, k.density_class, k.class_ord
FROM density_cells c JOIN classed k ON k.cell_id = c.cell_id, box WHERE {_MEETS.format(t='c')}
UNION ALL
SELECT 'road', r.road_id, NULL, NULL FROM road_segments r, box
WHERE r.highway = 'trunk' AND {_MEETS.format(t='r')}"""

# Cells per municipality where every outline is an upright rectangle and so equals its envelope.
DENSITY_BY_MUNICIPALITY_SQL = f"""WITH outlines AS (
  SELECT DISTINCT TRY_CAST(trim(muni_code7) AS DOUBLE)::BIGINT AS munic_co, xmin, ymin, xmax, ymax
  FROM boundaries WHERE TRY_CAST(trim(muni_code7) AS DOUBLE) IS NOT NULL),
classes AS ({DENSITY_CLASSES_SQL}),
centres AS (SELECT cell_id, any_value((xmin + xmax) / 2) AS x, any_value((ymin + ymax) / 2) AS y FROM density_cells GROUP BY cell_id),
located AS (
  SELECT c.cell_id, min(o.munic_co) AS munic_co
  FROM centres c LEFT JOIN outlines o ON x BETWEEN xmin AND xmax AND y BETWEEN ymin AND ymax GROUP BY c.cell_id)
SELECT munic_co, density_class, class_ord, count(*) AS n_cells,
       count(*) / sum(count(*)) OVER (PARTITION BY munic_co) AS share
FROM classes JOIN located USING (cell_id) GROUP BY munic_co, density_class, class_ord"""
