-- Observed cut-off dates with calendar attributes.
-- include: _fact
SELECT DISTINCT strftime(fecha_corte, '%Y%m%d') AS fecha_key, fecha_corte AS fecha, CAST(year(fecha_corte) AS INT) AS anio,
  CAST(month(fecha_corte) AS INT) AS mes_numero, strftime(fecha_corte, '%B') AS mes, strftime(fecha_corte, '%Y-%m') AS anio_mes,
  'T' || CAST(quarter(fecha_corte) AS VARCHAR) AS trimestre, CAST(weekofyear(fecha_corte) AS INT) AS semana,
  CAST(day(fecha_corte) AS INT) AS dia
FROM fact
