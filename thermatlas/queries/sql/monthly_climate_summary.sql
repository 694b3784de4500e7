SELECT station, month, count(*)::INT AS days, avg(high) AS mean_high, avg(low) AS mean_low,
       max(high) AS highest, min(low) AS lowest,
       (count(*) FILTER (high > 90))::INT AS hot_days, (count(*) FILTER (low < 32))::INT AS frost_days,
       sum(greatest(65 - (high + low) / 2, 0)) AS heating_degree_days,
       sum(greatest((high + low) / 2 - 65, 0)) AS cooling_degree_days
FROM day_extremes GROUP BY ALL
