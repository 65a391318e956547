-- Negative cells per report and column, with the report total.
-- include: _fact
, scope AS (SELECT source_file FROM gates WHERE read_error IS NULL AND faltantes = '' AND fecha_corte IS NOT NULL),
r AS (SELECT n.* FROM nums n JOIN scope USING (source_file)),
negs AS (
  SELECT source_file, 'Cantidad' AS columna FROM r WHERE n_cajas < 0
  UNION ALL SELECT source_file, 'Presentación' FROM r WHERE n_peso < 0
  UNION ALL SELECT source_file, 'Rack' FROM r WHERE n_rack < 0
  UNION ALL SELECT source_file, 'Nivel' FROM r WHERE n_nivel < 0
  UNION ALL SELECT source_file, 'Posición' FROM r WHERE n_pos < 0),
per AS (SELECT source_file, columna, count(*) AS celdas FROM negs GROUP BY ALL)
SELECT source_file, columna, celdas, sum(celdas) OVER (PARTITION BY source_file) AS total_archivo FROM per
