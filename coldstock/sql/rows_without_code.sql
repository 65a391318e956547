-- Rows and rows without a code per report.
-- include: _fact
SELECT source_file, count(*) AS filas, count(*) FILTER (WHERE NOT kept) AS filas_sin_codigo FROM nums GROUP BY source_file
