-- Discovered reports without a PROCESADO ledger row.
-- include: _fact
SELECT path, source_file FROM listed WHERE source_file NOT IN (SELECT archivo_original FROM load_ledger WHERE estado = 'PROCESADO' AND archivo_original IS NOT NULL)
