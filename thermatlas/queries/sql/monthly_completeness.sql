WITH calendar AS (
    SELECT station, unnest(generate_series(date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH)) AS start
    FROM station_reports GROUP BY station
)
SELECT c.station, strftime(start, '%Y-%m') AS month, count(ts) AS reports,
       (count(DISTINCT hour) FILTER (temperature IS NOT NULL))::INT AS hours_covered,
       (count(DISTINCT day) FILTER (temperature IS NOT NULL))::INT AS days_covered,
       hours_covered / (24 * day(last_day(start))) AS coverage
FROM calendar c LEFT JOIN station_reports r ON r.station = c.station AND r.month = strftime(start, '%Y-%m')
GROUP BY c.station, start
