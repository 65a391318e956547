-- Pallets, boxes and exact tonnes per cut-off and camara.
-- include: _fact
SELECT fecha_corte, camara, count(*) AS pallets, CAST(sum(cantidad_cajas) AS BIGINT) AS cajas, CAST(sum(CAST(toneladas AS DECIMAL(20,2))) AS DOUBLE) AS toneladas
FROM fact GROUP BY fecha_corte, camara
