-- Product keys with more than one code spelling or description.
-- include: _fact
, t AS (SELECT DISTINCT producto_key, codigo, producto, presentacion, tipo_produccion FROM fact)
SELECT producto_key, count(*) AS variantes, list_sort(list(DISTINCT presentacion) FILTER (WHERE presentacion IS NOT NULL)) AS presentaciones, list_sort(list(DISTINCT codigo)) AS codigos FROM t GROUP BY producto_key HAVING count(*) >= 2
