SELECT station, ts, report_type, lat, lon, HourlyDryBulbTemperature AS cell
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM reports)
