WITH vectors AS (
    SELECT lat, lon, month, count(*) AS readings, avg(speed) AS mean_speed,
           avg(if(speed = 0, 0, speed * sin(radians(direction)))) AS east,
           avg(if(speed = 0, 0, speed * cos(radians(direction)))) AS north
    FROM (SELECT *, NUMBER(HourlyWindSpeed) AS speed, NUMBER(HourlyWindDirection) AS direction FROM reports)
    WHERE speed = 0 OR speed > 0 AND direction BETWEEN 0 AND 360 GROUP BY ALL
)
SELECT * EXCLUDE (east, north), if(sqrt(east ^ 2 + north ^ 2) < 1e-6, 0, sqrt(east ^ 2 + north ^ 2)) AS resultant_speed,
       if(resultant_speed = 0, NULL, round(round(degrees(atan2(east, north)) + 360, 9))::INT % 360)
           AS resultant_direction
FROM vectors
