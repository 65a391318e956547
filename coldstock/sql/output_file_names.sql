-- Review file name of each accepted cut-off date.
-- include: _fact
SELECT fecha_corte, 'inventario_' || strftime(fecha_corte, '%d-%m-%Y') || '.xlsx' AS archivo_excel FROM winners
