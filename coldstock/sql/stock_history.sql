-- Measures per cut-off and product family with date key and month.
-- include: _fact
SELECT fecha_corte, strftime(fecha_corte, '%Y%m%d') AS fecha_key, strftime(fecha_corte, '%Y-%m') AS anio_mes, producto, count(*) AS pallets, CAST(sum(cantidad_cajas) AS BIGINT) AS cajas, CAST(sum(CAST(toneladas AS DECIMAL(20,2))) AS DOUBLE) AS toneladas
FROM fact GROUP BY fecha_corte, producto
