-- Distinct customer key and name pairs.
-- include: _fact
SELECT DISTINCT cliente_key, cliente FROM fact
