SELECT station, day, count(on_time) AS readings, min(on_time) AS low, max(on_time) AS high, avg(on_time) AS mean,
       count(*) - count(on_time) AS late_readings
FROM (SELECT *, if(received_at > day + INTERVAL 72 HOUR, NULL, temperature) AS on_time
      FROM station_reports WHERE temperature IS NOT NULL)
GROUP BY ALL
