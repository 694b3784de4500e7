SELECT file_id, line_no, station, ts, month, lat, lon, cells[6] AS name, report_type, cells[115] AS remark,
       NUMBER(cell) AS temperature, NUMBER(wind) AS wind_speed, list_count(cells)::INT AS filled_cells
FROM (SELECT *, cells[24] AS wind FROM lines) WHERE kind = 'report'
