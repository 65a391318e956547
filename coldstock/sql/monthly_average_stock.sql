-- Average of cut-off totals per month and warehouse.
-- include: _fact
, per AS (SELECT fecha_corte, strftime(fecha_corte, '%Y-%m') AS anio_mes, almacen, count(*) AS p, COALESCE(sum(CAST(toneladas AS DECIMAL(20,2))), 0) AS t FROM fact GROUP BY ALL),
cortes AS (SELECT strftime(fecha_corte, '%Y-%m') AS anio_mes, count(DISTINCT fecha_corte) AS cortes FROM fact GROUP BY ALL)
SELECT anio_mes, almacen, c.cortes, sum(p) / c.cortes AS pallets_promedio, CAST(sum(t) AS DOUBLE) / c.cortes AS toneladas_promedio FROM per JOIN cortes c USING (anio_mes) GROUP BY anio_mes, almacen, c.cortes
