-- Expiry, manufacture and update dates of every raw line.
-- include: _fact
SELECT source_file, sheet_row, COALESCE(CASE WHEN regexp_full_match(split_part(regexp_replace(fecha_caducidad, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(split_part(regexp_replace(fecha_caducidad, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(split_part(regexp_replace(fecha_caducidad, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(split_part(regexp_replace(fecha_caducidad, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(split_part(regexp_replace(fecha_caducidad, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '\d{1,2}-\d{1,2}-\d{4}') THEN CAST(try_strptime(split_part(regexp_replace(fecha_caducidad, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '%d-%m-%Y') AS DATE) END) AS fecha_caducidad, COALESCE(CASE WHEN regexp_full_match(split_part(regexp_replace(fecha_fabricacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(split_part(regexp_replace(fecha_fabricacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(split_part(regexp_replace(fecha_fabricacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(split_part(regexp_replace(fecha_fabricacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '%d/%m/%Y') AS DATE) END, CASE WHEN regexp_full_match(split_part(regexp_replace(fecha_fabricacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '\d{1,2}-\d{1,2}-\d{4}') THEN CAST(try_strptime(split_part(regexp_replace(fecha_fabricacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '%d-%m-%Y') AS DATE) END) AS fecha_fabricacion, upd_d AS fecha_actualizacion FROM nums
