-- Terms that the statements share. DuckDB evaluates only those that a statement uses.
WITH valid_dates AS (
    SELECT text, try_strptime(text, '%Y-%m-%dT%H:%M:%S') AS ts
    FROM (SELECT DATE AS text FROM observations
          UNION SELECT unnest(regexp_extract_all(line, '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d')) FROM csv_lines)
    WHERE strftime(try_strptime(text, '%Y-%m-%dT%H:%M:%S'), '%Y-%m-%dT%H:%M:%S') = text AND text >= '0001'
), reports AS (
    SELECT o.* EXCLUDE (STATION, REPORT_TYPE), o.STATION AS station, o.REPORT_TYPE AS report_type,
           LATITUDE AS lat, LONGITUDE AS lon, ts, year(ts)::INT AS year, strftime(ts, '%Y-%m') AS month,
           ts::DATE AS day, date_trunc('hour', ts) AS hour, NUMBER(HourlyDryBulbTemperature) AS temperature
    FROM observations o JOIN valid_dates ON text = o.DATE
    WHERE LATITUDE IS DISTINCT FROM 'LATITUDE'
), station_reports AS (
    SELECT * FROM reports WHERE station IS NOT NULL
), field_cells AS (
    SELECT station, lat, lon, ts, year, month, measure[7:] AS field, cell, NUMBER(cell) AS value
    FROM (SELECT station, lat, lon, ts, year, month, COLUMNS('^Hourly') FROM reports)
    UNPIVOT INCLUDE NULLS (cell FOR measure IN (COLUMNS('^Hourly')))
), field_months AS (
    SELECT year, lat, lon, month, field, count(value) AS readings, avg(value) AS mean FROM field_cells GROUP BY ALL
), field_years AS (
    SELECT year, lat, lon, field, count(mean)::INT AS months, avg(mean) AS value FROM field_months GROUP BY ALL
), heatmaps AS (
    SELECT *, if(vmax - vmin <= 1e-13 * greatest(-vmin, vmax), 0, (value - vmin) / (vmax - vmin)) AS norm,
           least(floor(256 * norm), 255)::INT AS color_index
    FROM (SELECT year, lat, lon, months, field, field || ' Heatmap' AS title, NUMBER(lon) AS x, NUMBER(lat) AS y,
                 value, min(value) OVER layer AS vmin, max(value) OVER layer AS vmax
          FROM field_years WHERE value IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
          WINDOW layer AS (PARTITION BY year, field))
), locations AS (
    SELECT lat, lon, NUMBER(lon) AS x, NUMBER(lat) AS y, count(*) AS reports, count(DISTINCT station) AS stations
    FROM reports GROUP BY lat, lon
), places AS (
    SELECT lat, lon, x, y FROM locations WHERE abs(x) <= 180 AND abs(y) <= 90
), distances AS (
    SELECT a.lat, a.lon, b.lat AS neighbour_lat, b.lon AS neighbour_lon,
           2 * 6371 * asin(least(1, sqrt(sin(radians(b.y - a.y) / 2) ^ 2
               + cos(radians(a.y)) * cos(radians(b.y)) * sin(radians(b.x - a.x) / 2) ^ 2))) AS km
    FROM places a JOIN places b ON (a.lat, a.lon) <> (b.lat, b.lon)
), month_means AS (
    SELECT lat, lon, year, month, count(*) AS readings, avg(temperature) AS mean
    FROM reports WHERE temperature IS NOT NULL GROUP BY ALL
), mapped_months AS (
    SELECT * FROM month_means JOIN places USING (lat, lon)
), mapped_years AS (
    SELECT year, lat, lon, x, y, avg(mean) AS value FROM mapped_months GROUP BY ALL
), month_cells AS (
    SELECT month, least(floor(y), 89)::INT AS cell_lat, if(x = 180, -180, floor(x))::INT AS cell_lon,
           count(*) AS locations, avg(mean) AS value
    FROM mapped_months GROUP BY ALL
), month_pairs AS (
    SELECT year, lat, lon, (row_number() OVER (PARTITION BY year, lat, lon ORDER BY month))::INT AS seq, month,
           avg(temperature) AS temperature, avg(NUMBER(HourlyWindSpeed)) AS wind_speed
    FROM reports GROUP BY year, lat, lon, month
), points AS (
    SELECT station, ts, max(temperature) AS temperature FROM station_reports
    WHERE temperature IS NOT NULL GROUP BY ALL
), day_extremes AS (
    SELECT station, month, day, max(temperature) AS high, min(temperature) AS low FROM station_reports
    WHERE temperature IS NOT NULL GROUP BY ALL
), rain_hours AS (
    SELECT station, month, day, hour, coalesce(max(amount), 0) AS hundredths,
           bool_or(cell = 'T') AND coalesce(max(amount), 0) = 0 AS is_trace
    FROM (SELECT *, HourlyPrecipitation AS cell,
                 if(NUMBER(cell) >= 0, round(NUMBER(cell)::DECIMAL(30, 10) * 100), NULL)::BIGINT AS amount
          FROM station_reports)
    WHERE amount IS NOT NULL OR cell = 'T' GROUP BY ALL
), split_lines AS (
    SELECT *, if(regexp_full_match(line || ',', '(("([^"]|"")*"|[^",]*),)*'),
                 [nullif(if(c[1] = '"', replace(c[2:-2], '""', '"'), c), '')
                  FOR c IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)], NULL) AS cells
    FROM csv_lines
), lines AS (
    SELECT split_lines.*, ts, year(ts)::INT AS year, strftime(ts, '%Y-%m') AS month, cells[1] AS station,
           cells[3] AS lat, cells[4] AS lon, cells[7] AS report_type, cells[11] AS cell,
           CASE WHEN regexp_full_match(line, '[ \t]*') THEN 'blank'
                WHEN len(cells) IS DISTINCT FROM 125 THEN 'malformed'
                WHEN cells[3] = 'LATITUDE' THEN 'header'
                WHEN ts IS NULL THEN 'bad_date' ELSE 'report' END AS kind
    FROM split_lines LEFT JOIN valid_dates ON text = cells[2]
), current_listings AS (
    SELECT * FROM listing_responses WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, listing_id DESC) = 1
), recorded_means AS (
    SELECT station, year(month_start)::INT AS year, month(month_start) AS month_of_year,
           arg_max(mean_temperature, record_id) AS mean
    FROM monthly_records WHERE station IS NOT NULL AND isfinite(mean_temperature) GROUP BY ALL
), positions AS (
    SELECT station, latitude, longitude FROM monthly_records WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY station ORDER BY record_id DESC) = 1
)
