SELECT year, field, row_number() OVER (PARTITION BY year, field ORDER BY lat NULLS FIRST, lon NULLS FIRST) AS seq,
       lat, lon, value, count(*) OVER (PARTITION BY year, field) AS points
FROM field_years WHERE field IN ('DryBulbTemperature', 'WindSpeed')
