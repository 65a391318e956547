-- Slot key and location type of each clean line.
-- include: _fact
SELECT source_file, sheet_row, ubicacion_key, tipo_ubicacion FROM keyed
