WITH edges AS (
    SELECT land_id, ring[i].lon AS x1, ring[i].lat AS y1, ring[i + 1].lon AS x2, ring[i + 1].lat AS y2
    FROM (SELECT *, unnest(range(1, len(ring))) AS i FROM land_outlines
          WHERE len(ring) >= 4 AND len([p FOR p IN ring IF p.lon IS NULL OR p.lat IS NULL]) = 0)
), hits AS (
    SELECT lat, lon, land_id FROM places, edges GROUP BY ALL
    HAVING count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / (y2 - y1)) % 2 = 1
        OR bool_or((x2 - x1) * (y - y1) = (y2 - y1) * (x - x1) AND x BETWEEN least(x1, x2) AND greatest(x1, x2)
                   AND y BETWEEN least(y1, y2) AND greatest(y1, y2))
)
SELECT year, lat, lon, value, land_id, land_name,
       count(*) OVER land AS land_locations, avg(value) OVER land AS land_mean
FROM mapped_years
LEFT JOIN (SELECT lat, lon, min(land_id) AS land_id FROM hits GROUP BY ALL) USING (lat, lon)
LEFT JOIN land_outlines USING (land_id)
WINDOW land AS (PARTITION BY year, land_id)
