-- Stock rolled up from warehouse group through warehouse to family.
-- include: _fact
SELECT fecha_corte, CAST(3 - grouping(almacen_grupo) - grouping(almacen) - grouping(producto) AS INTEGER) AS nivel, almacen_grupo, almacen, producto, count(*) AS pallets, CAST(sum(cantidad_cajas) AS BIGINT) AS cajas, CAST(sum(CAST(toneladas AS DECIMAL(20,2))) AS DOUBLE) AS toneladas FROM fact GROUP BY GROUPING SETS ((fecha_corte, almacen_grupo, almacen, producto), (fecha_corte, almacen_grupo, almacen), (fecha_corte, almacen_grupo), (fecha_corte))
