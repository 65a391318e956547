-- Distinct product code and description combinations.
-- include: _fact
SELECT DISTINCT producto_key, codigo, producto, presentacion, tipo_produccion FROM fact
