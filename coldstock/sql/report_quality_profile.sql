-- Missing or unparseable cells per report.
-- include: _fact
SELECT source_file, count(*) AS filas, count(*) FILTER (WHERE NOT kept) AS sin_codigo, count(*) FILTER (WHERE cantidad IS NOT NULL AND n_cajas IS NULL) AS cajas_invalidas, count(*) FILTER (WHERE peso_kg IS NOT NULL AND n_peso IS NULL) AS peso_invalido, count(*) FILTER (WHERE fecha_caducidad IS NOT NULL AND COALESCE(CASE WHEN regexp_full_match(split_part(regexp_replace(fecha_caducidad, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(split_part(regexp_replace(fecha_caducidad, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(split_part(regexp_replace(fecha_caducidad, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(split_part(regexp_replace(fecha_caducidad, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(split_part(regexp_replace(fecha_caducidad, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '\d{1,2}-\d{1,2}-\d{4}') THEN CAST(try_strptime(split_part(regexp_replace(fecha_caducidad, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '%d-%m-%Y') AS DATE) END) IS NULL) AS caducidad_invalida, count(*) FILTER (WHERE fecha_fabricacion IS NOT NULL AND COALESCE(CASE WHEN regexp_full_match(split_part(regexp_replace(fecha_fabricacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(split_part(regexp_replace(fecha_fabricacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(split_part(regexp_replace(fecha_fabricacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(split_part(regexp_replace(fecha_fabricacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(split_part(regexp_replace(fecha_fabricacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '\d{1,2}-\d{1,2}-\d{4}') THEN CAST(try_strptime(split_part(regexp_replace(fecha_fabricacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '%d-%m-%Y') AS DATE) END) IS NULL) AS fabricacion_invalida, count(*) FILTER (WHERE ubic_t IS NULL OR ubic_t = '') AS ubicacion_nula, count(*) FILTER (WHERE regexp_replace(empresa, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') IS NULL OR regexp_replace(empresa, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') = '') AS cliente_nulo FROM nums GROUP BY source_file
