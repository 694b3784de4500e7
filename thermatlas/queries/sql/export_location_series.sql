SELECT year, lat, lon, row_number() OVER (PARTITION BY year, lat, lon ORDER BY ts, cell NULLS FIRST) AS seq, ts, cell
FROM lines WHERE kind = 'report'
