SELECT lat, lon, month,
       HourlyDryBulbTemperature AS hourlydrybulbtemperature, HourlyWindDirection AS hourlywinddirection,
       HourlyWindGustSpeed AS hourlywindgustspeed, HourlyWindSpeed AS hourlywindspeed
FROM reports
