WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM distances WHERE km <= 5), reached AS (
    SELECT lat, lon, lat AS to_lat, lon AS to_lon FROM places
    UNION
    SELECT r.lat, r.lon, neighbour_lat, neighbour_lon FROM reached r JOIN links l ON l.lat = to_lat AND l.lon = to_lon
)
SELECT lat, lon, min([to_lat, to_lon])[1] AS site_lat, min([to_lat, to_lon])[2] AS site_lon, count(*) AS site_size
FROM reached GROUP BY lat, lon
