WITH normals AS (
    SELECT station, month_of_year, avg(mean) AS usual FROM recorded_means
    WHERE year BETWEEN 1991 AND 2020 GROUP BY ALL HAVING count(*) >= 24
)
SELECT station, year, latitude, longitude, count(*)::INT AS months, avg(m.mean) AS mean, avg(usual) AS normal,
       avg(m.mean - usual) AS anomaly
FROM recorded_means m JOIN normals USING (station, month_of_year) LEFT JOIN positions USING (station)
GROUP BY ALL
