-- Ledger rows as seven text columns.
-- include: _fact
SELECT COALESCE(archivo_original, '') AS archivo_original, COALESCE(fecha_archivo, '') AS fecha_archivo, COALESCE(fecha_procesamiento, '') AS fecha_procesamiento, COALESCE(estado, '') AS estado, COALESCE(archivo_excel_salida, '') AS archivo_excel_salida, COALESCE(archivo_csv_salida, '') AS archivo_csv_salida, COALESCE(observacion, '') AS observacion FROM load_ledger
