-- Stock per cut-off by days to expiry.
-- include: _fact
SELECT fecha_corte, CASE WHEN fecha_caducidad IS NULL THEN 'SIN_FECHA' WHEN fecha_caducidad - fecha_corte < 0 THEN 'VENCIDO' WHEN fecha_caducidad - fecha_corte <= 30 THEN '0-30' WHEN fecha_caducidad - fecha_corte <= 90 THEN '31-90' WHEN fecha_caducidad - fecha_corte <= 180 THEN '91-180' ELSE 'MAS_180' END AS tramo, count(*) AS pallets, CAST(sum(CAST(toneladas AS DECIMAL(20,2))) AS DOUBLE) AS toneladas FROM fact GROUP BY ALL
