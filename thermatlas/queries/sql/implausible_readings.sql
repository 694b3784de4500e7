WITH readings AS (
    SELECT station, ts, temperature, NUMBER(HourlyRelativeHumidity) AS humidity,
           NUMBER(HourlyWindDirection) AS direction, NUMBER(HourlyWindSpeed) AS speed,
           NUMBER(HourlyWindGustSpeed) AS gust, NUMBER(HourlyDewPointTemperature) AS dew
    FROM reports
)
SELECT station, ts, 'humidity_range' AS rule, humidity AS value FROM readings WHERE humidity < 0 OR humidity > 100
UNION ALL SELECT station, ts, 'direction_range', direction FROM readings WHERE direction < 0 OR direction > 360
UNION ALL SELECT station, ts, 'negative_wind', speed FROM readings WHERE speed < 0
UNION ALL SELECT station, ts, 'dew_above_air', dew FROM readings WHERE dew > temperature
UNION ALL SELECT station, ts, 'gust_below_wind', gust FROM readings WHERE gust < speed
