-- Winning report per cut-off date.
-- include: _fact
SELECT fecha_corte, source_file, n_aceptados FROM winners
