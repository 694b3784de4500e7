SELECT month, sum(n)::BIGINT AS locations, count(*)::INT AS cells,
       sum(value * cos(radians(south + 2.5))) / sum(cos(radians(south + 2.5))) AS weighted_mean,
       sum(total) / sum(n) AS plain_mean
FROM (SELECT month, least(floor(y / 5) * 5, 85) AS south, if(x = 180, -180, floor(x / 5) * 5) AS west,
             count(*) AS n, avg(mean) AS value, sum(mean) AS total
      FROM mapped_months GROUP BY ALL)
GROUP BY month
