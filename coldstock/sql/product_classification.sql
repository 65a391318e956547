-- Family, production type and pack description of every raw line.
-- include: _fact
, p AS (SELECT source_file, sheet_row, regexp_replace(producto_raw, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS prod_t, upper(regexp_replace(producto_raw, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS prod_u FROM report_rows),
p2 AS (SELECT *, CASE WHEN contains(prod_u, 'MANGO') THEN 'MANGO' WHEN contains(prod_u, 'PALTA') THEN 'PALTA' WHEN contains(prod_u, 'FRESA') THEN 'FRESA' WHEN contains(prod_u, 'PIÑA') THEN 'PIÑA' WHEN contains(prod_u, 'MARACUYA') THEN 'MARACUYA' WHEN contains(prod_u, 'GRANADA') THEN 'GRANADA' ELSE 'OTROS' END AS producto FROM p)
SELECT source_file, sheet_row, producto, CASE WHEN contains(prod_u, 'ORGANICO') OR contains(prod_u, 'ORGÁNICO') THEN 'ORGÁNICO' ELSE 'CONVENCIONAL' END AS tipo_produccion, regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(prod_t, '(?i)^' || producto || '[\s\x0B\x{85}\p{Z}]*', ''), '(^|[^\p{L}\p{N}])(?i:ORGANICO|ORGÁNICO|CONVENCIONAL)($|[^\p{L}\p{N}])', '\1\2', 'g'), '(^|[^\p{L}\p{N}])(?i:ORGANICO|ORGÁNICO|CONVENCIONAL)($|[^\p{L}\p{N}])', '\1\2', 'g'), '[\s\x0B\x{85}\p{Z}]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS presentacion FROM p2
