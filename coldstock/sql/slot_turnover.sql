-- Grid slots kept, changed, emptied or newly filled between cut-offs.
-- include: _fact
, grid AS (
  SELECT 'CAM' || lpad(trim(replace(upper(camara), 'CÁMARA', '')), CAST(greatest(2, length(trim(replace(upper(camara), 'CÁMARA', '')))) AS INTEGER), '0') || '-R' || printf('%03d', rack) || '-N' || printf('%02d', nivel) || '-P' || printf('%02d', posicion) AS ubicacion_key, 'VELNORA' AS almacen, camara, rack, nivel, posicion, camara_orden, es_operativa, es_estructural
  FROM (SELECT c.camara, CAST(r.rack AS BIGINT) AS rack, CAST(n.nivel AS BIGINT) AS nivel, CAST(p.posicion AS BIGINT) AS posicion,
               c.camara_orden, c.es_operativa, c.es_estructural
        FROM chamber_capacity c, LATERAL range(1, c.racks + 1) r(rack), LATERAL range(1, c.niveles + 1) n(nivel),
             LATERAL range(1, c.posiciones + 1) p(posicion))
),
dates AS (SELECT DISTINCT fecha_corte FROM fact),
pairs AS (SELECT fecha_corte, lag(fecha_corte) OVER (ORDER BY fecha_corte) AS fecha_anterior FROM dates),
content AS (SELECT f.fecha_corte, f.ubicacion_key, list_sort(list(DISTINCT f.producto_key)) AS s FROM fact f JOIN grid g ON f.ubicacion_key = g.ubicacion_key AND f.almacen = g.almacen GROUP BY ALL),
cmp AS (SELECT p.fecha_corte, p.fecha_anterior, a.s AS now_s, b.s AS before_s FROM pairs p JOIN content a ON a.fecha_corte = p.fecha_corte FULL OUTER JOIN content b ON b.fecha_corte = p.fecha_anterior AND b.ubicacion_key = a.ubicacion_key WHERE p.fecha_anterior IS NOT NULL),
cmp2 AS (SELECT p.fecha_corte, p.fecha_anterior, a.s AS now_s, b.s AS before_s FROM pairs p JOIN content b ON b.fecha_corte = p.fecha_anterior LEFT JOIN content a ON a.fecha_corte = p.fecha_corte AND a.ubicacion_key = b.ubicacion_key WHERE a.ubicacion_key IS NULL),
allc AS (SELECT * FROM cmp WHERE now_s IS NOT NULL UNION ALL SELECT * FROM cmp2)
SELECT p.fecha_corte, p.fecha_anterior, count(*) FILTER (WHERE now_s IS NOT NULL AND before_s IS NOT NULL AND now_s = before_s) AS iguales, count(*) FILTER (WHERE now_s IS NOT NULL AND before_s IS NOT NULL AND now_s <> before_s) AS cambiados, count(*) FILTER (WHERE now_s IS NULL AND before_s IS NOT NULL) AS vaciados, count(*) FILTER (WHERE now_s IS NOT NULL AND before_s IS NULL) AS nuevos FROM pairs p LEFT JOIN allc c ON c.fecha_corte = p.fecha_corte WHERE p.fecha_anterior IS NOT NULL GROUP BY p.fecha_corte, p.fecha_anterior
