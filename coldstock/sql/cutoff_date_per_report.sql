-- Cut-off date and its sheet row per readable discovered report.
-- include: _fact
, firsts AS (SELECT source_file, arg_min(upd_d, sheet_row) FILTER (WHERE upd_d IS NOT NULL) AS fecha_corte,
                    min(sheet_row) FILTER (WHERE upd_d IS NOT NULL) AS fila FROM nums GROUP BY source_file)
SELECT l.path, l.source_file, f.fecha_corte, f.fila FROM listed l LEFT JOIN firsts f USING (source_file)
WHERE l.read_error IS NULL
