SELECT year, lat, lon, (row_number() OVER (PARTITION BY year, lat, lon ORDER BY month))::INT AS seq,
       avg(temperature) AS temperature, avg(NUMBER(HourlyWindSpeed)) AS wind_speed
FROM (SELECT * REPLACE (coalesce(lat, '') AS lat, coalesce(lon, '') AS lon) FROM reports)
GROUP BY year, lat, lon, month
