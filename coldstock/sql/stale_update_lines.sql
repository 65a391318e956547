-- Kept lines older than the cut-off, or undated, per winning report.
-- include: _fact
SELECT n.source_file, w.fecha_corte, count(*) AS filas, count(*) FILTER (WHERE n.upd_d < w.fecha_corte) AS desactualizadas, count(*) FILTER (WHERE n.upd_d IS NULL) AS sin_fecha FROM nums n JOIN winners w USING (source_file) WHERE n.kept GROUP BY n.source_file, w.fecha_corte
