SELECT station, month, count(*)::INT AS hours, (count(*) FILTER (h.hundredths > 0))::INT AS wet_hours,
       (count(*) FILTER (is_trace))::INT AS trace_hours, sum(h.hundredths)::BIGINT AS hundredths,
       if(max(day_total) > 0, first(day ORDER BY day_total DESC, day), NULL) AS wettest_day,
       max(day_total)::BIGINT AS wettest_hundredths
FROM (SELECT *, sum(hundredths) OVER (PARTITION BY station, day) AS day_total FROM rain_hours) h
GROUP BY station, month
