-- Stock per cut-off by days since manufacture.
-- include: _fact
SELECT fecha_corte, CASE WHEN fecha_fabricacion IS NULL THEN 'SIN_FECHA' WHEN fecha_corte - fecha_fabricacion < 0 THEN 'FUTURA' WHEN fecha_corte - fecha_fabricacion <= 30 THEN '0-30' WHEN fecha_corte - fecha_fabricacion <= 90 THEN '31-90' WHEN fecha_corte - fecha_fabricacion <= 180 THEN '91-180' WHEN fecha_corte - fecha_fabricacion <= 365 THEN '181-365' ELSE 'MAS_365' END AS tramo, count(*) AS pallets, CAST(sum(CAST(toneladas AS DECIMAL(20,2))) AS DOUBLE) AS toneladas FROM fact GROUP BY ALL
