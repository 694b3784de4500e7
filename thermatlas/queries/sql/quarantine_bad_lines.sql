SELECT file_id, line_no, file_path, kind, if(kind = 'bad_date', cells[2], NULL) AS date_cell, line
FROM lines WHERE kind IN ('malformed', 'bad_date')
