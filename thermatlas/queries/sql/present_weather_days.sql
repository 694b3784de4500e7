SELECT station, month, regexp_extract(piece, '^[+-]?([A-Z]{2})', 1) AS code, count(DISTINCT hour)::INT AS hours,
       count(DISTINCT day)::INT AS days, (count(DISTINCT hour) FILTER (piece[1] = '+'))::INT AS heavy_hours
FROM (SELECT *, unnest(regexp_split_to_array(HourlyPresentWeatherType, '[ |]')) AS piece FROM station_reports)
WHERE code <> '' GROUP BY ALL
