WITH steps AS (
    SELECT *, lead(ts) OVER along AS next_ts, lead(temperature) OVER along AS next
    FROM points WINDOW along AS (PARTITION BY station ORDER BY ts)
)
SELECT station, ts AS hour, temperature, false AS interpolated FROM points WHERE ts = date_trunc('hour', ts)
UNION ALL
SELECT station, hour, temperature + (next - temperature) * epoch(hour - ts) / epoch(next_ts - ts), true
FROM (SELECT *, unnest(generate_series(date_trunc('hour', ts), next_ts, INTERVAL 1 HOUR)) AS hour
      FROM steps WHERE next_ts <= ts + INTERVAL 6 HOUR)
WHERE ts < hour AND hour < next_ts
