SELECT year, cell_lat::INT AS cell_lat, cell_lon::INT AS cell_lon, count(*) AS locations, min(km) AS nearest_km,
       sum(value / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS value
FROM (SELECT *, 2 * 6371 * asin(least(1, sqrt(sin(radians(cell_lat + 0.5 - y) / 2) ^ 2
                + cos(radians(y)) * cos(radians(cell_lat + 0.5)) * sin(radians(cell_lon + 0.5 - x) / 2) ^ 2))) AS km
      FROM mapped_years, range(-90, 90) a(cell_lat), range(-180, 180) b(cell_lon)
      WHERE abs(cell_lat - y) < 4)
WHERE km <= 250 GROUP BY ALL
