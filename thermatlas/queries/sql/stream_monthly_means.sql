SELECT lat, lon, month, count(*) AS reports, count(temperature) AS readings, avg(temperature) AS mean,
       max(received_at) AS last_received
FROM reports GROUP BY ALL
