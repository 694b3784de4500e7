SELECT *, mean - avg(mean) OVER (PARTITION BY lat, lon, season) AS departure
FROM (SELECT lat, lon,
             CASE WHEN month(ts) IN (12, 1, 2) THEN 'DJF' WHEN month(ts) <= 5 THEN 'MAM'
                  WHEN month(ts) <= 8 THEN 'JJA' ELSE 'SON' END AS season,
             hour(ts)::INT AS hour_of_day, count(*) AS readings, avg(temperature) AS mean
      FROM reports WHERE temperature IS NOT NULL GROUP BY ALL)
