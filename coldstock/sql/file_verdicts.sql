-- Verdict per discovered report (message text compared only for fixed messages).
-- include: _fact
SELECT source_file, path, estado, fecha_archivo,
  CASE WHEN read_error IS NOT NULL THEN read_error
       WHEN faltantes <> '' THEN 'Faltan columnas: ' || faltantes
       WHEN fecha_corte IS NULL THEN 'No se encontraron fechas válidas en ''Fecha Actualización'''
       WHEN negativos > 0 THEN 'Valores negativos detectados. Corregir Excel original.'
       WHEN filas_malas > 0 THEN 'Valores no enteros o fuera de rango en Cantidad, Rack, Nivel o Posición: ' || filas_malas || ' fila(s)'
       WHEN filas_con_codigo = 0 THEN 'El snapshot está vacío; no se escribe la partición'
       ELSE 'OK | partición: fecha_corte=' || strftime(fecha_corte, '%Y-%m-%d') END AS observacion
FROM verdicts
