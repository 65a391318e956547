-- Box count, weight and tonnes of every raw line.
-- include: _fact
SELECT source_file, sheet_row, n_cajas AS cajas, n_peso AS peso_kg, round_even(n_peso / 1000 * 100, 0) / 100 AS toneladas FROM nums
