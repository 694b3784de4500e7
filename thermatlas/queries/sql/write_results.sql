SELECT year, lat, lon, count(*)::INT AS length, min(month) AS first_month, max(month) AS last_month
FROM month_pairs GROUP BY ALL
