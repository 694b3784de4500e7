WITH marked AS (
    SELECT *, if(temperature = lag(temperature) OVER along
                 AND lag(ts) OVER along >= ts - INTERVAL 24 HOUR, 0, 1) AS begins
    FROM points WINDOW along AS (PARTITION BY station ORDER BY ts)
)
SELECT station, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS points, temperature
FROM (SELECT *, sum(begins) OVER (PARTITION BY station ORDER BY ts) AS run FROM marked)
GROUP BY station, run, temperature HAVING count(*) >= 8 AND last_ts >= first_ts + INTERVAL 6 HOUR
