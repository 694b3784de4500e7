SELECT station, ts,
       NUMBER(HourlyAltimeterSetting) AS HourlyAltimeterSetting,
       NUMBER(HourlyDewPointTemperature) AS HourlyDewPointTemperature,
       NUMBER(HourlyDryBulbTemperature) AS HourlyDryBulbTemperature,
       NUMBER(HourlyPrecipitation) AS HourlyPrecipitation,
       NUMBER(HourlyPresentWeatherType) AS HourlyPresentWeatherType,
       NUMBER(HourlyPressureChange) AS HourlyPressureChange,
       NUMBER(HourlyPressureTendency) AS HourlyPressureTendency,
       NUMBER(HourlyRelativeHumidity) AS HourlyRelativeHumidity,
       NUMBER(HourlySkyConditions) AS HourlySkyConditions,
       NUMBER(HourlySeaLevelPressure) AS HourlySeaLevelPressure,
       NUMBER(HourlyStationPressure) AS HourlyStationPressure,
       NUMBER(HourlyVisibility) AS HourlyVisibility,
       NUMBER(HourlyWetBulbTemperature) AS HourlyWetBulbTemperature,
       NUMBER(HourlyWindDirection) AS HourlyWindDirection,
       NUMBER(HourlyWindGustSpeed) AS HourlyWindGustSpeed,
       NUMBER(HourlyWindSpeed) AS HourlyWindSpeed
FROM reports
