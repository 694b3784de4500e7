WITH RECURSIVE passes AS (
    SELECT lat, lon, month, count(*) AS readings, avg(temperature) AS raw_mean, 0 AS rounds, list(temperature) AS rest
    FROM reports WHERE temperature IS NOT NULL GROUP BY lat, lon, month
    UNION ALL
    SELECT lat, lon, month, readings, raw_mean, rounds + 1, [t FOR t IN rest IF abs(t - centre) <= bound] AS survivors
    FROM (SELECT *, list_avg(rest) AS centre, 3 * list_stddev_pop(rest) + 1e-6 AS bound FROM passes)
    WHERE len(survivors) < len(rest)
)
SELECT lat, lon, month, readings, len(rest) AS kept, rounds, raw_mean, list_avg(rest) AS clipped_mean
FROM passes QUALIFY rounds = max(rounds) OVER (PARTITION BY lat, lon, month)
