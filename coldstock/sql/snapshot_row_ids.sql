-- Line number and row id of each clean line.
-- include: _fact
SELECT source_file, sheet_row, source_row_num, snapshot_row_id FROM keyed
