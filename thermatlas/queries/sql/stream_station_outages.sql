SELECT station, ts AS silent_from, lead(ts) OVER (PARTITION BY station ORDER BY ts) AS resumed_at,
       date_diff('second', ts, coalesce(resumed_at, max(ts) OVER ())) AS seconds
FROM (SELECT DISTINCT station, ts FROM station_reports) QUALIFY seconds > 86400
