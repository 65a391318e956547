-- Chamber label and numeric rack, level and position of every raw line.
-- include: _fact
SELECT source_file, sheet_row, CASE p1 WHEN '01' THEN 'CÁMARA 01' WHEN '02' THEN 'CÁMARA 02' WHEN '03' THEN 'CÁMARA 03' WHEN 'RECEPCION' THEN 'RECEPCIÓN' WHEN 'Recepcion' THEN 'RECEPCIÓN' WHEN 'RECEPCIÓN' THEN 'RECEPCIÓN' ELSE p1 END AS camara, n_rack AS rack, n_nivel AS nivel, n_pos AS posicion FROM nums
