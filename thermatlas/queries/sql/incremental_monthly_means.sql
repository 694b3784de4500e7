SELECT load, lat, lon, month, if(row_number() OVER so_far = 1, 'inserted', 'updated') AS action,
       (sum(n) OVER so_far)::BIGINT AS readings, sum(total) OVER so_far / sum(n) OVER so_far AS mean
FROM (SELECT strftime(received_at, '%Y-Q') || quarter(received_at) AS load, lat, lon, month,
             count(temperature) AS n, sum(temperature) AS total
      FROM reports GROUP BY ALL)
WINDOW so_far AS (PARTITION BY lat, lon, month ORDER BY load)
