WITH fits AS (
    SELECT a.station, count(*) AS pairs, 10 * median((b.mean - a.mean) / (b.year - a.year)) AS trend,
           avg(sign(b.mean - a.mean)) AS tau
    FROM recorded_means a JOIN recorded_means b USING (station, month_of_year)
    WHERE a.year < b.year GROUP BY ALL
), spans AS (
    SELECT station, count(*)::INT AS months, min(year) AS first_year, max(year) AS last_year
    FROM recorded_means GROUP BY ALL
)
SELECT station, latitude, longitude, months, first_year, last_year, pairs, trend, tau
FROM fits JOIN spans USING (station) LEFT JOIN positions USING (station)
