SELECT a.year, a.lat, a.lon, count(*)::INT AS months, avg(a.mean) AS mean, avg(b.mean) AS previous_mean,
       avg(a.mean) - avg(b.mean) AS change
FROM month_means a JOIN month_means b
  ON a.lat IS NOT DISTINCT FROM b.lat AND a.lon IS NOT DISTINCT FROM b.lon
 AND a.year = b.year + 1 AND a.month[6:] = b.month[6:]
GROUP BY 1, 2, 3
