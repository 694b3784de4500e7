WITH windows AS (
    SELECT a.station, a.month, (60 * length)::INT AS minutes, sum(b.hundredths)::BIGINT AS hundredths,
           a.hour AS last_hour
    FROM rain_hours a, range(1, 4) l(length), range(3) k(back), rain_hours b
    WHERE a.hundredths > 0 AND back < length AND b.station = a.station AND b.hour = a.hour - to_hours(back)
    GROUP BY ALL
)
SELECT * FROM windows
QUALIFY row_number() OVER (PARTITION BY station, month, minutes ORDER BY hundredths DESC, last_hour) = 1
