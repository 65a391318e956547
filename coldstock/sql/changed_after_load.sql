-- Loaded reports whose file changed since, or that would now be rejected or load another cut-off.
-- include: _fact
, loads AS (SELECT archivo_original AS source_file, fecha_procesamiento, COALESCE(fecha_archivo, '') AS fecha FROM load_ledger WHERE estado = 'PROCESADO')
, latest AS (SELECT source_file, max(fecha_procesamiento) AS ultima_carga FROM loads GROUP BY source_file)
SELECT * FROM (
  SELECT v.path, v.source_file, m.ultima_carga,
    l.landed_at > strptime(m.ultima_carga, '%Y-%m-%d %H:%M:%S') AS archivo_nuevo,
    v.estado <> 'PROCESADO' AS rechazado,
    NOT EXISTS (SELECT 1 FROM loads x WHERE x.source_file = v.source_file AND x.fecha_procesamiento = m.ultima_carga
                AND x.fecha = COALESCE(v.fecha_archivo, '')) AS otra_fecha
  FROM verdicts v JOIN latest m USING (source_file) JOIN listed l USING (path)
) WHERE archivo_nuevo OR rechazado OR otra_fecha
