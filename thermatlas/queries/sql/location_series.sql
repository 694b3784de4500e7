SELECT year, lat, lon,
       row_number() OVER (PARTITION BY year, lat, lon ORDER BY ts, HourlyDryBulbTemperature NULLS FIRST) AS seq,
       ts, HourlyDryBulbTemperature AS cell
FROM reports
