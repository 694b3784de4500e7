SELECT station, ts, temperature, lag(temperature) OVER along AS previous, lead(temperature) OVER along AS next
FROM points WINDOW along AS (PARTITION BY station ORDER BY ts)
QUALIFY lag(ts) OVER along >= ts - INTERVAL 3 HOUR AND lead(ts) OVER along <= ts + INTERVAL 3 HOUR
    AND (temperature - previous > 15 AND temperature - next > 15
         OR previous - temperature > 15 AND next - temperature > 15)
