WITH daily AS (
    SELECT lat, lon, day, avg(temperature) AS mean FROM reports WHERE temperature IS NOT NULL GROUP BY ALL
), pairs AS (
    SELECT * FROM distances d
    WHERE EXISTS (SELECT 1 FROM daily WHERE lat = d.lat AND lon = d.lon)
      AND EXISTS (SELECT 1 FROM daily WHERE lat = d.neighbour_lat AND lon = d.neighbour_lon)
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY round(km, 9), neighbour_lat, neighbour_lon) <= 3
), shared AS (
    SELECT p.*, a.mean AS own, b.mean AS other
    FROM pairs p JOIN daily a ON a.lat = p.lat AND a.lon = p.lon
    JOIN daily b ON b.lat = neighbour_lat AND b.lon = neighbour_lon AND b.day = a.day
)
SELECT lat, lon, neighbour_lat, neighbour_lon, count(own)::INT AS days, avg(own - other) AS bias,
       if(count(own) >= 3 AND min(own) < max(own) AND min(other) < max(other), corr(own, other), NULL) AS correlation
FROM pairs LEFT JOIN shared USING (lat, lon, neighbour_lat, neighbour_lon) GROUP BY ALL
