WITH states AS (
    SELECT station, ts, lat, lon, ELEVATION AS elevation, NAME AS name FROM station_reports
    QUALIFY row_number() OVER (PARTITION BY station, ts ORDER BY lat DESC NULLS LAST, lon DESC NULLS LAST,
                               ELEVATION DESC NULLS LAST, NAME DESC NULLS LAST) = 1
), changes AS (
    SELECT *, [lat, lon, elevation, name] IS DISTINCT FROM
              lag([lat, lon, elevation, name]) OVER (PARTITION BY station ORDER BY ts) AS is_new
    FROM states
)
SELECT station, version, lat, lon, elevation, name, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY station ORDER BY version) AS valid_to, count(*) AS report_times
FROM (SELECT *, (sum(is_new::INT) OVER (PARTITION BY station ORDER BY ts))::INT AS version FROM changes)
GROUP BY station, version, lat, lon, elevation, name
