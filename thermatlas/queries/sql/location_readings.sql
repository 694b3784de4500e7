SELECT lat, lon, ts, HourlyDryBulbTemperature FROM reports
