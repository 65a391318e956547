-- Required headers missing per readable report.
-- include: _fact
SELECT path, source_file, faltantes, faltantes = '' AS ok, CASE WHEN faltantes <> '' THEN 'Faltan columnas: ' || faltantes END AS mensaje FROM gates JOIN listed USING (path, source_file) WHERE listed.header IS NOT NULL
