-- The ten customers holding most tonnes per cut-off.
-- include: _fact
, per AS (SELECT fecha_corte, cliente_key, COALESCE(CAST(sum(CAST(toneladas AS DECIMAL(20,2))) AS DOUBLE), 0) AS toneladas, count(*) AS pallets FROM fact WHERE cliente_key IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY fecha_corte ORDER BY toneladas DESC, pallets DESC, cliente_key ASC) AS puesto FROM per)
SELECT fecha_corte, CAST(puesto AS INTEGER) AS puesto, cliente_key, toneladas, pallets FROM ranked WHERE puesto <= 10
