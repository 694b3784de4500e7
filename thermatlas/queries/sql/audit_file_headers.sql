WITH layout AS (SELECT list(column_name)[:125] AS names FROM (DESCRIBE observations)), headers AS (
    SELECT file_id, len(cells)::INT AS header_cells,
           [i FOR i IN range(126) IF cells[i + 1] IS DISTINCT FROM names[i + 1] OR (i = 125 AND len(cells) > 125)][1]
               AS difference
    FROM (SELECT * FROM lines WHERE kind <> 'blank' QUALIFY line_no = min(line_no) OVER (PARTITION BY file_id)), layout
    WHERE cells[3] = 'LATITUDE'
)
SELECT file_id,
       CASE WHEN header_cells IS NULL THEN 'absent' WHEN difference IS NULL THEN 'match' ELSE 'differs' END AS state,
       header_cells, difference::INT AS first_difference, count(*) FILTER (kind = 'report') AS reports,
       count(*) FILTER (kind IN ('malformed', 'bad_date')) AS bad_lines
FROM lines LEFT JOIN headers USING (file_id) GROUP BY ALL
