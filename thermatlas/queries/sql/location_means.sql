SELECT year, lat, lon, sum(n)::BIGINT AS readings, count(mean)::INT AS months, avg(mean) AS value,
       sum(total) / sum(n) AS pooled_mean
FROM (SELECT year, lat, lon, month, count(temperature) AS n, sum(temperature) AS total, avg(temperature) AS mean
      FROM reports GROUP BY ALL)
GROUP BY ALL
