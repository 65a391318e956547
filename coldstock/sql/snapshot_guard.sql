-- Kept rows per report past the whole-number gate.
-- include: _fact
SELECT source_file, filas_con_codigo, filas_con_codigo > 0 AS ok FROM gates WHERE read_error IS NULL AND faltantes = '' AND fecha_corte IS NOT NULL AND negativos = 0 AND filas_malas = 0
