SELECT station, ts, temperature, count(*) OVER past AS points, avg(temperature) OVER past AS mean,
       min(temperature) OVER past AS low, max(temperature) OVER past AS high
FROM points WINDOW past AS (PARTITION BY station ORDER BY ts RANGE INTERVAL 86399 SECOND PRECEDING)
