-- Customer keys with more than one name spelling.
-- include: _fact
SELECT cliente_key, count(DISTINCT cliente) AS variantes, list_sort(list(DISTINCT cliente)) AS nombres, count(*) AS pallets FROM fact WHERE cliente IS NOT NULL GROUP BY cliente_key HAVING count(DISTINCT cliente) >= 2
