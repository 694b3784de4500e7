WITH stored AS (
    SELECT station, ts, report_type, HourlyDryBulbTemperature AS cell FROM reports
    QUALIFY row_number() OVER (PARTITION BY station, ts, report_type
                               ORDER BY received_at DESC, cell DESC NULLS LAST) = 1
), delivered AS (
    SELECT station, ts, report_type, cell FROM lines WHERE kind = 'report'
    QUALIFY row_number() OVER (PARTITION BY station, ts, report_type ORDER BY file_id DESC, line_no DESC) = 1
)
SELECT coalesce(s.station, d.station) AS station, coalesce(s.ts, d.ts) AS ts,
       coalesce(s.report_type, d.report_type) AS report_type, if(d.ts IS NULL, s.cell, d.cell) AS cell,
       s.cell AS previous_cell,
       CASE WHEN s.ts IS NULL THEN 'inserted' WHEN d.ts IS NULL THEN 'kept' ELSE 'updated' END AS action
FROM stored s FULL JOIN delivered d
  ON s.station IS NOT DISTINCT FROM d.station AND s.ts = d.ts AND s.report_type IS NOT DISTINCT FROM d.report_type
