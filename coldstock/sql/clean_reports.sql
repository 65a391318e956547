-- Clean stock lines of the winning reports.
-- include: _fact
SELECT * FROM clean
