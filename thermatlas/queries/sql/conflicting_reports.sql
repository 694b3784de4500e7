SELECT station, ts, report_type, sum(n)::BIGINT AS copies, count(*) AS versions, min(earliest) AS first_received,
       max(latest) AS last_received, min(temperature) AS lowest, max(temperature) AS highest
FROM (SELECT * EXCLUDE (received_at), count(*) AS n, min(received_at) AS earliest, max(received_at) AS latest
      FROM reports GROUP BY ALL)
GROUP BY ALL HAVING copies > 1
