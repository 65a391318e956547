-- Pallets dispatched while stock of the same customer and product that expires earlier stayed, at the depot.
WITH report_rows AS (SELECT * FROM depot_rows), report_files AS (SELECT * FROM depot_files)
SELECT * FROM (
-- include: _fact
, steps AS (SELECT fecha_corte, lag(fecha_corte) OVER (ORDER BY fecha_corte) AS fecha_anterior FROM (SELECT DISTINCT fecha_corte FROM fact))
, held AS (
  SELECT fecha_corte, cliente_key, producto_key, lote, fecha_caducidad, count(*) AS n FROM fact
  WHERE fecha_caducidad IS NOT NULL GROUP BY ALL
)
, lots AS (
  SELECT s.fecha_corte, s.fecha_anterior, b.cliente_key, b.producto_key, b.fecha_caducidad,
    greatest(b.n - COALESCE(a.n, 0), 0) AS salio, least(b.n, COALESCE(a.n, 0)) AS quedo
  FROM steps s JOIN held b ON b.fecha_corte = s.fecha_anterior
  LEFT JOIN held a ON a.fecha_corte = s.fecha_corte AND a.cliente_key IS NOT DISTINCT FROM b.cliente_key
    AND a.producto_key = b.producto_key AND a.lote IS NOT DISTINCT FROM b.lote AND a.fecha_caducidad = b.fecha_caducidad
)
SELECT g.fecha_corte, g.fecha_anterior, g.cliente_key, g.producto_key, sum(g.salio)::BIGINT AS salidas,
  sum(CASE WHEN EXISTS (
    SELECT 1 FROM lots o WHERE o.fecha_corte = g.fecha_corte AND o.cliente_key IS NOT DISTINCT FROM g.cliente_key
      AND o.producto_key = g.producto_key AND o.quedo > 0 AND o.fecha_caducidad >= g.fecha_corte
      AND o.fecha_caducidad < g.fecha_caducidad) THEN g.salio ELSE 0 END)::BIGINT AS infracciones,
  min(g.fecha_caducidad) FILTER (WHERE g.quedo > 0 AND g.fecha_caducidad >= g.fecha_corte) AS caducidad_pendiente
FROM lots g GROUP BY ALL HAVING infracciones > 0
)
