-- Pallets of every lot at the depot: received, dispatched, in stock and where they stand.
WITH report_rows AS (SELECT * FROM depot_rows), report_files AS (SELECT * FROM depot_files)
SELECT * FROM (
-- include: _fact
, dates AS (SELECT DISTINCT fecha_corte FROM fact)
, lots AS (SELECT DISTINCT cliente_key, producto_key, lote FROM fact WHERE lote IS NOT NULL)
, counts AS (
  SELECT l.cliente_key, l.producto_key, l.lote, d.fecha_corte, count(f.fecha_corte) AS n
  FROM lots l CROSS JOIN dates d LEFT JOIN fact f ON f.fecha_corte = d.fecha_corte AND f.producto_key = l.producto_key
    AND f.lote = l.lote AND f.cliente_key IS NOT DISTINCT FROM l.cliente_key
  GROUP BY ALL
)
, steps AS (
  SELECT *, n - lag(n, 1, 0) OVER (PARTITION BY cliente_key, producto_key, lote ORDER BY fecha_corte) AS cambio FROM counts
)
, places AS (
  SELECT cliente_key, producto_key, lote, almacen, ubicacion_key, count(*) AS pallets FROM fact
  WHERE fecha_corte = (SELECT max(fecha_corte) FROM dates) GROUP BY ALL
)
SELECT s.cliente_key, s.producto_key, s.lote,
  sum(greatest(s.cambio, 0))::BIGINT AS recibidos, sum(greatest(-s.cambio, 0))::BIGINT AS despachados,
  max_by(s.n, s.fecha_corte) AS en_stock, max(s.fecha_corte) FILTER (WHERE s.cambio < 0) AS ultima_salida,
  COALESCE((SELECT list({'almacen': p.almacen, 'ubicacion_key': p.ubicacion_key, 'pallets': p.pallets}
      ORDER BY p.almacen NULLS FIRST, p.ubicacion_key NULLS FIRST)
    FROM places p WHERE p.producto_key = s.producto_key AND p.lote = s.lote AND p.cliente_key IS NOT DISTINCT FROM s.cliente_key
  ), []) AS lugares
FROM steps s GROUP BY s.cliente_key, s.producto_key, s.lote
)
