-- Ledger names matching no discovered report.
-- include: _fact
SELECT archivo_original, count(*) AS intentos, bool_or(COALESCE(estado = 'PROCESADO', false)) AS procesado FROM load_ledger WHERE archivo_original IS NOT NULL AND archivo_original NOT IN (SELECT source_file FROM listed) GROUP BY archivo_original
