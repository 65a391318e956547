-- Tonnes and externally held share per cut-off and customer.
-- include: _fact
SELECT fecha_corte, cliente_key, CAST(sum(CAST(toneladas AS DECIMAL(20,2))) AS DOUBLE) AS toneladas, COALESCE(CAST(sum(CAST(toneladas AS DECIMAL(20,2))) FILTER (WHERE almacen_grupo = 'EXTERNOS') AS DOUBLE), 0) AS toneladas_externas, CASE WHEN CAST(sum(CAST(toneladas AS DECIMAL(20,2))) AS DOUBLE) <> 0 THEN COALESCE(CAST(sum(CAST(toneladas AS DECIMAL(20,2))) FILTER (WHERE almacen_grupo = 'EXTERNOS') AS DOUBLE), 0) / CAST(sum(CAST(toneladas AS DECIMAL(20,2))) AS DOUBLE) END AS participacion_externa FROM fact WHERE cliente_key IS NOT NULL GROUP BY ALL
