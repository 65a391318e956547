-- Normalised warehouse, stock status and group of every raw line.
-- include: _fact
, w AS (SELECT source_file, sheet_row, regexp_replace(almacen_raw, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS alm_t FROM report_rows),
w2 AS (SELECT *, CASE WHEN contains(upper(alm_t), 'VELNORA') THEN 'VELNORA' WHEN contains(upper(alm_t), 'QUELTAFRIO') THEN 'QUELTAFRIO' WHEN contains(upper(alm_t), 'GLACIO') THEN 'GLACIO COLD' ELSE alm_t END AS almacen FROM w)
SELECT source_file, sheet_row, almacen, CASE WHEN contains(upper(alm_t), 'VELNORA') AND contains(upper(alm_t), 'REEMPAQUE') THEN 'REEMPAQUE' ELSE 'DISPONIBLE' END AS estado_producto, CASE WHEN upper(almacen) = 'VELNORA' THEN 'VELNORA' ELSE 'EXTERNOS' END AS almacen_grupo FROM w2
