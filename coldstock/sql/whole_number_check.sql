-- Fractional or out-of-range kept numbers per report past the negative gate.
-- include: _fact
SELECT source_file, filas_malas, filas_malas = 0 AS ok FROM gates WHERE read_error IS NULL AND faltantes = '' AND fecha_corte IS NOT NULL AND negativos = 0
