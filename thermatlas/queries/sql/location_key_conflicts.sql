WITH spelled AS (SELECT locations.* FROM locations SEMI JOIN places USING (lat, lon)), users AS (
    SELECT x, y, count(DISTINCT station) AS point_stations FROM reports JOIN places USING (lat, lon) GROUP BY ALL
)
SELECT lat, lon, reports, stations, count(*) OVER (PARTITION BY x, y) AS point_spellings, point_stations,
       first(lat) OVER by_use AS main_lat, first(lon) OVER by_use AS main_lon
FROM spelled JOIN users USING (x, y)
WINDOW by_use AS (PARTITION BY x, y ORDER BY reports DESC, lat, lon)
QUALIFY point_spellings > 1 OR point_stations > 1
