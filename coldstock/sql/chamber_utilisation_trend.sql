-- Occupied share per chamber and cut-off against the previous cut-off.
-- include: _fact
, grid AS (
  SELECT 'CAM' || lpad(trim(replace(upper(camara), 'CÁMARA', '')), CAST(greatest(2, length(trim(replace(upper(camara), 'CÁMARA', '')))) AS INTEGER), '0') || '-R' || printf('%03d', rack) || '-N' || printf('%02d', nivel) || '-P' || printf('%02d', posicion) AS ubicacion_key, 'VELNORA' AS almacen, camara, rack, nivel, posicion, camara_orden, es_operativa, es_estructural
  FROM (SELECT c.camara, CAST(r.rack AS BIGINT) AS rack, CAST(n.nivel AS BIGINT) AS nivel, CAST(p.posicion AS BIGINT) AS posicion,
               c.camara_orden, c.es_operativa, c.es_estructural
        FROM chamber_capacity c, LATERAL range(1, c.racks + 1) r(rack), LATERAL range(1, c.niveles + 1) n(nivel),
             LATERAL range(1, c.posiciones + 1) p(posicion))
),
held AS (SELECT DISTINCT f.fecha_corte, g.camara, g.ubicacion_key FROM fact f JOIN grid g ON f.ubicacion_key = g.ubicacion_key AND f.almacen = g.almacen),
cap AS (SELECT camara, count(*) AS slots FROM grid GROUP BY camara),
occ AS (SELECT fecha_corte, camara, count(*) AS ocupados FROM held GROUP BY ALL)
, occupancy AS (SELECT d.fecha_corte, c.camara, c.slots, COALESCE(o.ocupados, 0) AS ocupados, c.slots - COALESCE(o.ocupados, 0) AS libres, COALESCE(o.ocupados, 0) / c.slots AS ratio FROM (SELECT DISTINCT fecha_corte FROM fact) d CROSS JOIN cap c LEFT JOIN occ o ON o.fecha_corte = d.fecha_corte AND o.camara = c.camara)
SELECT camara, fecha_corte, slots, ocupados, ratio, lag(ratio) OVER (PARTITION BY camara ORDER BY fecha_corte) AS ratio_anterior,
  ratio - lag(ratio) OVER (PARTITION BY camara ORDER BY fecha_corte) AS cambio FROM occupancy
