WITH winds AS (
    SELECT station, NUMBER(HourlyWindSpeed) AS speed, NUMBER(HourlyWindDirection) AS direction,
           CASE WHEN speed = 0 THEN 'CALM' WHEN HourlyWindDirection = 'VRB' THEN 'VRB'
                WHEN direction BETWEEN 0 AND 360
                THEN ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][round(direction / 45)::INT + 1] END AS sector
    FROM station_reports
)
SELECT station, sector, least(floor(speed / 5) * 5, 30)::INT AS speed_from, count(*) AS readings,
       count(*) / sum(count(*)) OVER (PARTITION BY station) AS share
FROM winds WHERE speed >= 0 AND sector IS NOT NULL GROUP BY 1, 2, 3
