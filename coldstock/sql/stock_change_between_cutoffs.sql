-- Product pallets and tonnes against the previous cut-off.
-- include: _fact
, dates AS (SELECT DISTINCT fecha_corte FROM fact),
pairs AS (SELECT fecha_corte, lag(fecha_corte) OVER (ORDER BY fecha_corte) AS fecha_anterior FROM dates),
per AS (SELECT fecha_corte, producto_key, count(*) AS p, COALESCE(sum(CAST(toneladas AS DECIMAL(20,2))), 0) AS t FROM fact GROUP BY ALL),
now AS (SELECT p.fecha_corte, p.fecha_anterior, x.producto_key, x.p, x.t FROM pairs p JOIN per x USING (fecha_corte) WHERE p.fecha_anterior IS NOT NULL),
bef AS (SELECT p.fecha_corte, p.fecha_anterior, x.producto_key, x.p, x.t FROM pairs p JOIN per x ON x.fecha_corte = p.fecha_anterior)
SELECT COALESCE(n.fecha_corte, b.fecha_corte) AS fecha_corte, COALESCE(n.fecha_anterior, b.fecha_anterior) AS fecha_anterior, COALESCE(n.producto_key, b.producto_key) AS producto_key, COALESCE(b.p, 0) AS pallets_anterior, COALESCE(n.p, 0) AS pallets, COALESCE(n.p, 0) - COALESCE(b.p, 0) AS delta_pallets, CAST(COALESCE(b.t, 0) AS DOUBLE) AS toneladas_anterior, CAST(COALESCE(n.t, 0) AS DOUBLE) AS toneladas, CAST(COALESCE(n.t, 0) - COALESCE(b.t, 0) AS DOUBLE) AS delta_toneladas FROM now n FULL OUTER JOIN bef b ON n.fecha_corte = b.fecha_corte AND n.producto_key IS NOT DISTINCT FROM b.producto_key
