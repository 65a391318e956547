-- Reports directly in the landing folder.
-- include: _fact
SELECT path, source_file, landed_at, byte_size FROM listed
