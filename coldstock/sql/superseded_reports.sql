-- Accepted reports replaced by a later-named one.
-- include: _fact
SELECT v.source_file, v.fecha_corte, w.source_file AS ganador, v.filas_con_codigo AS filas, wv.filas_con_codigo AS filas_ganador FROM verdicts v JOIN winners w USING (fecha_corte) JOIN verdicts wv ON wv.source_file = w.source_file WHERE v.estado = 'PROCESADO' AND v.source_file <> w.source_file
