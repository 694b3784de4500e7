SELECT month, side,
       (row_number() OVER (PARTITION BY month, side ORDER BY if(side = 'warmest', -mean, mean), lat, lon))::INT AS rank,
       lat, lon, readings, mean
FROM (SELECT *, unnest(['warmest', 'coldest']) AS side FROM mapped_months)
QUALIFY rank <= 10
