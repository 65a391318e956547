-- Counts of one incremental run.
-- include: _fact
, pend AS (SELECT path FROM listed WHERE source_file NOT IN (SELECT archivo_original FROM load_ledger WHERE estado = 'PROCESADO' AND archivo_original IS NOT NULL))
SELECT count(*) AS descubiertos, count(*) FILTER (WHERE p.path IS NULL) AS omitidos, count(*) FILTER (WHERE p.path IS NOT NULL AND v.estado = 'PROCESADO') AS procesados, count(*) FILTER (WHERE p.path IS NOT NULL AND v.estado = 'ERROR') AS errores, count(*) FILTER (WHERE p.path IS NOT NULL AND v.estado = 'ERROR_NEGATIVOS') AS errores_negativos FROM listed l LEFT JOIN pend p USING (path) LEFT JOIN verdicts v ON v.path = l.path
