WITH thresholds AS (
    SELECT station, list(high ORDER BY high)[ceil(9 * count(*) / 10)::INT] AS threshold
    FROM day_extremes GROUP BY station
), hot_days AS (
    SELECT *, day - (row_number() OVER (PARTITION BY station ORDER BY day))::INT AS spell
    FROM day_extremes JOIN thresholds USING (station) WHERE high >= threshold
)
SELECT station, min(day) AS first_day, max(day) AS last_day, count(*)::INT AS days, threshold, max(high) AS peak,
       first(day ORDER BY high DESC, day) AS peak_day
FROM hot_days GROUP BY station, spell, threshold HAVING count(*) >= 3
