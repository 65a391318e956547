-- Negative checked cells of reports past the header and date gates.
-- include: _fact
, scope AS (SELECT source_file FROM gates WHERE read_error IS NULL AND faltantes = '' AND fecha_corte IS NOT NULL),
r AS (SELECT n.* FROM nums n JOIN scope USING (source_file))
SELECT * FROM (SELECT source_file, sheet_row, 'Cantidad' AS columna, n_cajas AS valor, codigo, producto_raw FROM r UNION ALL SELECT source_file, sheet_row, 'Presentación', n_peso, codigo, producto_raw FROM r UNION ALL SELECT source_file, sheet_row, 'Rack', n_rack, codigo, producto_raw FROM r UNION ALL SELECT source_file, sheet_row, 'Nivel', n_nivel, codigo, producto_raw FROM r UNION ALL SELECT source_file, sheet_row, 'Posición', n_pos, codigo, producto_raw FROM r) WHERE valor < 0
