-- Consecutive cut-offs further apart than seven days.
-- include: _fact
, dates AS (SELECT DISTINCT fecha_corte FROM fact),
pairs AS (SELECT fecha_corte, lag(fecha_corte) OVER (ORDER BY fecha_corte) AS fecha_anterior FROM dates)
SELECT fecha_anterior, fecha_corte, CAST(fecha_corte - fecha_anterior AS INTEGER) AS dias FROM pairs WHERE fecha_corte - fecha_anterior > 7
