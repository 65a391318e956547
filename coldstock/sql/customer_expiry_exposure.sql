-- Tonnes held, expiring within 30 days and expired, per cut-off and customer.
-- include: _fact
SELECT fecha_corte, cliente_key, CAST(sum(CAST(toneladas AS DECIMAL(20,2))) AS DOUBLE) AS toneladas,
  CAST(COALESCE(sum(CAST(toneladas AS DECIMAL(20,2))) FILTER (WHERE fecha_caducidad - fecha_corte BETWEEN 0 AND 30), 0) AS DOUBLE) AS toneladas_por_vencer,
  CAST(COALESCE(sum(CAST(toneladas AS DECIMAL(20,2))) FILTER (WHERE fecha_caducidad - fecha_corte < 0), 0) AS DOUBLE) AS toneladas_vencidas,
  count(*) FILTER (WHERE fecha_caducidad - fecha_corte BETWEEN 0 AND 30) AS pallets_por_vencer,
  CASE WHEN sum(CAST(toneladas AS DECIMAL(20,2))) <> 0 THEN CAST(COALESCE(sum(CAST(toneladas AS DECIMAL(20,2))) FILTER (WHERE fecha_caducidad - fecha_corte BETWEEN 0 AND 30), 0) AS DOUBLE)
       / CAST(sum(CAST(toneladas AS DECIMAL(20,2))) AS DOUBLE) END AS participacion_por_vencer
FROM fact WHERE cliente_key IS NOT NULL GROUP BY fecha_corte, cliente_key
