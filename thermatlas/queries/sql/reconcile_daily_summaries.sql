SELECT station, day, max(NUMBER(DailyMaximumDryBulbTemperature)) AS published_high,
       min(NUMBER(DailyMinimumDryBulbTemperature)) AS published_low, count(temperature) AS readings,
       max(temperature) AS observed_high, min(temperature) AS observed_low,
       published_high - observed_high AS high_gap, published_low - observed_low AS low_gap
FROM station_reports GROUP BY station, day HAVING coalesce(published_high, published_low) IS NOT NULL
