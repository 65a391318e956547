-- The snapshot fact.
-- include: _fact
SELECT * FROM fact
