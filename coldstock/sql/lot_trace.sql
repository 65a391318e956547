-- First and last cut-off, cut-offs seen and pallets per product lot.
-- include: _fact
, per AS (SELECT producto_key, lote, fecha_corte, count(*) AS n FROM fact WHERE lote IS NOT NULL GROUP BY ALL)
SELECT producto_key, lote, min(fecha_corte) AS primera, max(fecha_corte) AS ultima, count(*) AS cortes, max(n) AS max_pallets, arg_max(n, fecha_corte) AS pallets_ultima FROM per GROUP BY ALL
