SELECT CASE WHEN band IS NULL THEN 'all' WHEN year IS NULL THEN 'band' WHEN month IS NULL THEN 'year'
            ELSE 'month' END AS level,
       band, year, month, count(DISTINCT (lat, lon)) AS locations, count(*) AS location_months,
       avg(m.mean) AS mean, min(m.mean) AS lowest, max(m.mean) AS highest
FROM (SELECT *, least(floor(y / 10) * 10, 80)::INT AS band FROM mapped_months) m
GROUP BY ROLLUP (band, year, month) HAVING count(*) > 0
