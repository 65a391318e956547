-- Lines typed more than once in one report.
-- include: _fact
SELECT source_file, min(sheet_row) AS primera_fila, count(*) AS copias, codigo FROM report_rows GROUP BY source_file, fecha_actualizacion, empresa, almacen_raw, ubicacion, codigo, cantidad, peso_kg, lote, fecha_caducidad, fecha_fabricacion, producto_raw HAVING count(*) >= 2
