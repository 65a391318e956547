-- Days between cut-off and arrival per dated report.
-- include: _fact
SELECT l.path, l.source_file, s.fecha_corte, l.landed_at, CAST(CAST(l.landed_at AS DATE) - s.fecha_corte AS INTEGER) AS dias_retraso, CAST(l.landed_at AS DATE) - s.fecha_corte > 7 AS tardio FROM listed l JOIN file_stats s USING (source_file) WHERE l.read_error IS NULL AND s.fecha_corte IS NOT NULL
