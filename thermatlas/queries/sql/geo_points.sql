SELECT lat, lon, x, y, 'POINT (' || x || ' ' || y || ')' AS wkt, abs(x) <= 180 AND abs(y) <= 90 AS mappable,
       reports, stations
FROM locations WHERE x IS NOT NULL AND y IS NOT NULL
