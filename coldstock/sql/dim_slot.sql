-- Every slot of the home warehouse grid.
-- include: _fact
, grid AS (
  SELECT 'CAM' || lpad(trim(replace(upper(camara), 'CÁMARA', '')), CAST(greatest(2, length(trim(replace(upper(camara), 'CÁMARA', '')))) AS INTEGER), '0') || '-R' || printf('%03d', rack) || '-N' || printf('%02d', nivel) || '-P' || printf('%02d', posicion) AS ubicacion_key, 'VELNORA' AS almacen, camara, rack, nivel, posicion, camara_orden, es_operativa, es_estructural
  FROM (SELECT c.camara, CAST(r.rack AS BIGINT) AS rack, CAST(n.nivel AS BIGINT) AS nivel, CAST(p.posicion AS BIGINT) AS posicion,
               c.camara_orden, c.es_operativa, c.es_estructural
        FROM chamber_capacity c, LATERAL range(1, c.racks + 1) r(rack), LATERAL range(1, c.niveles + 1) n(nivel),
             LATERAL range(1, c.posiciones + 1) p(posicion))
)
SELECT * FROM grid
