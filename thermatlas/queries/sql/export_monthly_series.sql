SELECT year, lat, lon, month, (row_number() OVER (PARTITION BY year, lat, lon ORDER BY month))::INT AS seq,
       avg(NUMBER(cell)) AS mean
FROM lines WHERE kind = 'report' GROUP BY year, lat, lon, month
