-- Stock per cut-off and tipo_produccion with the share of the cut-off's tonnes.
-- include: _fact
, g AS (SELECT fecha_corte, tipo_produccion, count(*) AS pallets, CAST(sum(cantidad_cajas) AS BIGINT) AS cajas, CAST(sum(CAST(toneladas AS DECIMAL(20,2))) AS DOUBLE) AS toneladas FROM fact GROUP BY fecha_corte, tipo_produccion)
SELECT *, CASE WHEN sum(toneladas) OVER (PARTITION BY fecha_corte) <> 0
               THEN toneladas / sum(toneladas) OVER (PARTITION BY fecha_corte) END AS participacion
FROM g
