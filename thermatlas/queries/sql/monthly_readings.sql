SELECT lat, lon, month, HourlyDryBulbTemperature FROM reports
