-- Shared common table expressions: the snapshot fact built from report_files and report_rows.
-- Ends with the CTE "fact"; including queries continue with ", name AS (...)" or "SELECT".
WITH
cells AS (
  SELECT
    source_file, sheet_row, fecha_actualizacion, empresa, almacen_raw, codigo, cantidad, peso_kg,
    lote, fecha_caducidad, fecha_fabricacion, producto_raw,
    regexp_replace(ubicacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS ubic_t,
    regexp_replace(codigo, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS codigo_t,
    regexp_replace(regexp_replace(cantidad, '[\s\x0B\x{85}\p{Z}]+', '', 'g'),
                   '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS cantidad_t,
    regexp_replace(peso_kg, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS peso_t,
    split_part(regexp_replace(fecha_actualizacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1) AS upd_t
  FROM report_rows
),
parts AS (
  SELECT *,
    regexp_replace(string_split(ubic_t, ',')[1], '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS p1,
    regexp_replace(string_split(ubic_t, ',')[2], '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS p2,
    regexp_replace(string_split(ubic_t, ',')[3], '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS p3,
    regexp_replace(string_split(ubic_t, ',')[4], '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS p4
  FROM cells
),
nums AS (
  SELECT *,
    CASE WHEN regexp_full_match(cantidad_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(cantidad_t AS DOUBLE) END AS n_cajas,
    CASE WHEN regexp_full_match(peso_t, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(peso_t AS DOUBLE) END AS n_peso,
    CASE WHEN regexp_full_match(p2, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(p2 AS DOUBLE) END AS n_rack,
    CASE WHEN regexp_full_match(p3, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(p3 AS DOUBLE) END AS n_nivel,
    CASE WHEN regexp_full_match(p4, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(p4 AS DOUBLE) END AS n_pos,
    codigo_t IS NOT NULL AND codigo_t NOT IN ('', 'nan', 'None') AS kept,
    COALESCE(
      CASE WHEN regexp_full_match(upd_t, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(upd_t, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(upd_t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(upd_t, '%m/%d/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(upd_t, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(upd_t, '%d/%m/%Y') AS DATE) END
    ) AS upd_d
  FROM parts
),
listed AS (
  SELECT * FROM report_files
  WHERE starts_with(path, 'landing/') AND length(path) > 8 AND strpos(substr(path, 9), '/') = 0
    AND ends_with(lower(source_file), '.xlsx') AND NOT starts_with(source_file, '~$')
),
file_stats AS (
  SELECT source_file,
    arg_min(upd_d, sheet_row) FILTER (WHERE upd_d IS NOT NULL) AS fecha_corte,
    sum((COALESCE(n_cajas < 0, false))::INT + (COALESCE(n_peso < 0, false))::INT
        + (COALESCE(n_rack < 0, false))::INT + (COALESCE(n_nivel < 0, false))::INT
        + (COALESCE(n_pos < 0, false))::INT) AS negativos,
    count(*) FILTER (WHERE kept AND (
        (n_cajas IS NOT NULL AND (n_cajas <> floor(n_cajas) OR n_cajas < -9.223372036854775808e18 OR n_cajas >= 9.223372036854775808e18))
     OR (n_rack IS NOT NULL AND (n_rack <> floor(n_rack) OR n_rack < -9.223372036854775808e18 OR n_rack >= 9.223372036854775808e18))
     OR (n_nivel IS NOT NULL AND (n_nivel <> floor(n_nivel) OR n_nivel < -9.223372036854775808e18 OR n_nivel >= 9.223372036854775808e18))
     OR (n_pos IS NOT NULL AND (n_pos <> floor(n_pos) OR n_pos < -9.223372036854775808e18 OR n_pos >= 9.223372036854775808e18)))) AS filas_malas,
    count(*) FILTER (WHERE kept) AS filas_con_codigo
  FROM nums GROUP BY source_file
),
gates AS (
  SELECT l.path, l.source_file, l.read_error,
    array_to_string(list_filter(['Fecha Actualización', 'Empresa', 'Almacén', 'Ubicación', 'Código', 'Cantidad',
      'Presentación', 'Lote', 'Fecha Caducidad', 'Fecha Fabricación', 'Producto'],
      lambda h: NOT COALESCE(list_contains(l.header, h), false)), ', ') AS faltantes,
    s.fecha_corte, COALESCE(s.negativos, 0) AS negativos, COALESCE(s.filas_malas, 0) AS filas_malas,
    COALESCE(s.filas_con_codigo, 0) AS filas_con_codigo
  FROM listed l LEFT JOIN file_stats s USING (source_file)
),
verdicts AS (
  SELECT *,
    CASE WHEN read_error IS NOT NULL OR faltantes <> '' OR fecha_corte IS NULL THEN 'ERROR'
         WHEN negativos > 0 THEN 'ERROR_NEGATIVOS'
         WHEN filas_malas > 0 OR filas_con_codigo = 0 THEN 'ERROR'
         ELSE 'PROCESADO' END AS estado,
    CASE WHEN read_error IS NOT NULL OR faltantes <> '' OR fecha_corte IS NULL THEN ''
         ELSE strftime(fecha_corte, '%Y-%m-%d') END AS fecha_archivo
  FROM gates
),
winners AS (
  SELECT fecha_corte, source_file, n_aceptados FROM (
    SELECT fecha_corte, source_file, count(*) OVER (PARTITION BY fecha_corte) AS n_aceptados,
      row_number() OVER (PARTITION BY fecha_corte ORDER BY lower(source_file) DESC, source_file DESC) AS rk
    FROM verdicts WHERE estado = 'PROCESADO') WHERE rk = 1
),
clean_base AS (
  SELECT n.*, w.fecha_corte,
    regexp_replace(n.producto_raw, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS prod_t,
    upper(regexp_replace(n.producto_raw, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) AS prod_u,
    regexp_replace(n.almacen_raw, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS alm_t
  FROM nums n JOIN winners w USING (source_file)
  WHERE n.kept
),
clean_fam AS (
  SELECT *,
    CASE WHEN contains(prod_u, 'MANGO') THEN 'MANGO' WHEN contains(prod_u, 'PALTA') THEN 'PALTA'
         WHEN contains(prod_u, 'FRESA') THEN 'FRESA' WHEN contains(prod_u, 'PIÑA') THEN 'PIÑA'
         WHEN contains(prod_u, 'MARACUYA') THEN 'MARACUYA' WHEN contains(prod_u, 'GRANADA') THEN 'GRANADA'
         ELSE 'OTROS' END AS producto,
    CASE WHEN contains(upper(alm_t), 'VELNORA') THEN 'VELNORA' WHEN contains(upper(alm_t), 'QUELTAFRIO') THEN 'QUELTAFRIO'
         WHEN contains(upper(alm_t), 'GLACIO') THEN 'GLACIO COLD' ELSE alm_t END AS almacen
  FROM clean_base
),
clean AS (
  SELECT source_file, sheet_row, fecha_corte,
    regexp_replace(empresa, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS cliente,
    almacen,
    CASE WHEN contains(upper(alm_t), 'VELNORA') AND contains(upper(alm_t), 'REEMPAQUE') THEN 'REEMPAQUE' ELSE 'DISPONIBLE' END AS estado_producto,
    CASE p1 WHEN '01' THEN 'CÁMARA 01' WHEN '02' THEN 'CÁMARA 02' WHEN '03' THEN 'CÁMARA 03'
            WHEN 'RECEPCION' THEN 'RECEPCIÓN' WHEN 'Recepcion' THEN 'RECEPCIÓN' WHEN 'RECEPCIÓN' THEN 'RECEPCIÓN'
            ELSE p1 END AS camara,
    CAST(n_rack AS BIGINT) AS rack, CAST(n_nivel AS BIGINT) AS nivel, CAST(n_pos AS BIGINT) AS posicion,
    codigo_t AS codigo,
    CAST(n_cajas AS BIGINT) AS cantidad_cajas,
    round_even(n_peso / 1000 * 100, 0) / 100 AS toneladas,
    regexp_replace(lote, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS lote,
    COALESCE(
      CASE WHEN regexp_full_match(split_part(regexp_replace(fecha_fabricacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '\d{4}-\d{2}-\d{2}')
           THEN CAST(try_strptime(split_part(regexp_replace(fecha_fabricacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(split_part(regexp_replace(fecha_fabricacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}')
           THEN CAST(try_strptime(split_part(regexp_replace(fecha_fabricacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '%d/%m/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(split_part(regexp_replace(fecha_fabricacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '\d{1,2}-\d{1,2}-\d{4}')
           THEN CAST(try_strptime(split_part(regexp_replace(fecha_fabricacion, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '%d-%m-%Y') AS DATE) END
    ) AS fecha_fabricacion,
    COALESCE(
      CASE WHEN regexp_full_match(split_part(regexp_replace(fecha_caducidad, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '\d{4}-\d{2}-\d{2}')
           THEN CAST(try_strptime(split_part(regexp_replace(fecha_caducidad, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(split_part(regexp_replace(fecha_caducidad, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '\d{1,2}/\d{1,2}/\d{4}')
           THEN CAST(try_strptime(split_part(regexp_replace(fecha_caducidad, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '%d/%m/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(split_part(regexp_replace(fecha_caducidad, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '\d{1,2}-\d{1,2}-\d{4}')
           THEN CAST(try_strptime(split_part(regexp_replace(fecha_caducidad, '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g'), ' ', 1), '%d-%m-%Y') AS DATE) END
    ) AS fecha_caducidad,
    producto,
    regexp_replace(regexp_replace(
      regexp_replace(regexp_replace(
        regexp_replace(prod_t, '(?i)^' || producto || '[\s\x0B\x{85}\p{Z}]*', ''),
        '(^|[^\p{L}\p{N}])(?i:ORGANICO|ORGÁNICO|CONVENCIONAL)($|[^\p{L}\p{N}])', '\1\2', 'g'),
        '(^|[^\p{L}\p{N}])(?i:ORGANICO|ORGÁNICO|CONVENCIONAL)($|[^\p{L}\p{N}])', '\1\2', 'g'),
      '[\s\x0B\x{85}\p{Z}]+', ' ', 'g'), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g') AS presentacion,
    CASE WHEN contains(prod_u, 'ORGANICO') OR contains(prod_u, 'ORGÁNICO') THEN 'ORGÁNICO' ELSE 'CONVENCIONAL' END AS tipo_produccion
  FROM clean_fam
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY source_file ORDER BY sheet_row) + 1 AS source_row_num
  FROM clean
),
keyed AS (
  SELECT
    sheet_row,
    fecha_corte, cliente, almacen, estado_producto, camara, rack, nivel, posicion, codigo, cantidad_cajas,
    toneladas, lote, fecha_fabricacion, fecha_caducidad, producto, presentacion, tipo_produccion,
    strftime(fecha_corte, '%Y%m%d') AS fecha_key,
    upper(cliente) AS cliente_key,
    upper(codigo) AS producto_key,
    CASE WHEN starts_with(upper(camara), 'CÁMARA') AND rack IS NOT NULL AND nivel IS NOT NULL AND posicion IS NOT NULL
         THEN 'CAM' || lpad(trim(replace(upper(camara), 'CÁMARA', '')), CAST(greatest(2, length(trim(replace(upper(camara), 'CÁMARA', '')))) AS INTEGER), '0')
              || '-R' || printf('%03d', rack) || '-N' || printf('%02d', nivel)
              || '-P' || printf('%02d', posicion) END AS ubicacion_key,
    CASE WHEN upper(almacen) = 'VELNORA' THEN 'VELNORA' ELSE 'EXTERNOS' END AS almacen_grupo,
    CASE WHEN starts_with(upper(camara), 'CÁMARA') AND rack IS NOT NULL AND nivel IS NOT NULL AND posicion IS NOT NULL THEN 'POSICION'
         WHEN upper(camara) = 'RECEPCIÓN' THEN 'RECEPCION'
         WHEN upper(almacen) IS DISTINCT FROM 'VELNORA' THEN 'EXTERNO'
         ELSE 'SIN_UBICACION' END AS tipo_ubicacion,
    CAST(1 AS BIGINT) AS pallets,
    source_file,
    CAST(source_row_num AS BIGINT) AS source_row_num,
    sha1(strftime(fecha_corte, '%Y-%m-%d') || '|' || source_file || '|' || CAST(source_row_num AS VARCHAR)) AS snapshot_row_id
  FROM numbered
),
fact AS (
  SELECT fecha_corte, cliente, almacen, estado_producto, camara, rack, nivel, posicion, codigo, cantidad_cajas,
    toneladas, lote, fecha_fabricacion, fecha_caducidad, producto, presentacion, tipo_produccion, fecha_key,
    cliente_key, producto_key, ubicacion_key, almacen_grupo, tipo_ubicacion, pallets, source_file, source_row_num,
    snapshot_row_id
  FROM keyed
)
